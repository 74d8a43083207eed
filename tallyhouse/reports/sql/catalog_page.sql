SELECT product_id, product_name, category_name, price,
       (SELECT coalesce(sum(stock), 0)::BIGINT FROM inventory WHERE product_id = p.product_id)
           AS total_stock,
       count(*) OVER () AS total_matches
FROM products p LEFT JOIN categories USING (category_id)
ORDER BY product_name, product_id
LIMIT 12
