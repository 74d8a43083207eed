SELECT product_id, product_name, category_name, price,
       (SELECT coalesce(sum(stock), 0)::BIGINT FROM inventory WHERE product_id = p.product_id)
           AS total_stock,
       count(*) OVER () AS total_matches,
       (row_number() OVER (ORDER BY product_name, product_id) + 11) // 12 AS page_by_name,
       (row_number() OVER (ORDER BY price, product_id) + 11) // 12 AS page_by_price_asc,
       (row_number() OVER (ORDER BY price DESC, product_id) + 11) // 12 AS page_by_price_desc
FROM products p LEFT JOIN categories USING (category_id)
WHERE regexp_matches(product_name, '[Pp][Rr][Oo]') OR regexp_matches(category_name, '[Pp][Rr][Oo]')
