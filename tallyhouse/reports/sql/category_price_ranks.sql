SELECT product_id, category_name, product_name, price,
       row_number() OVER (PARTITION BY category_id ORDER BY price DESC, product_id) AS row_num,
       rank() OVER dearest AS price_rank, dense_rank() OVER dearest AS price_dense_rank
FROM products JOIN categories USING (category_id)
WINDOW dearest AS (PARTITION BY category_id ORDER BY price DESC)
