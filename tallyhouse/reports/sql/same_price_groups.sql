SELECT product_id, product_name, price, min(product_id) OVER at_price AS group_id,
       count(*) OVER at_price - 1 AS competitors
FROM products
WINDOW at_price AS (PARTITION BY price)
QUALIFY competitors > 0
