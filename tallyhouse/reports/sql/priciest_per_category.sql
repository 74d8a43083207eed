SELECT product_id, category_name, product_name, price
FROM products JOIN categories USING (category_id)
QUALIFY price = max(price) OVER (PARTITION BY category_id)
