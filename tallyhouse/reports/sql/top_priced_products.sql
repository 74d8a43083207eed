WITH whole AS (SELECT (sum(price) * 100)::HUGEINT AS cents, count(*) AS n FROM products)
SELECT product_id, (row_number() OVER (ORDER BY price DESC, product_id))::INT AS place,
       product_name, price, cogs, price - cogs AS gross_margin,
       round((cents * 10 // n)::BIGINT * 0.001, 2) AS avg_price,
       round(((price * 100000)::HUGEINT * n // nullif(cents, 0))::BIGINT * 0.001, 2) AS price_index
FROM products, whole
QUALIFY place <= 10
