SELECT category_id, category_name, count(product_id) AS products,
       row_number() OVER (ORDER BY category_name, category_id) AS place
FROM categories LEFT JOIN products USING (category_id)
GROUP BY category_id, category_name
