WITH words AS (
    SELECT unnest(regexp_extract_all(lower(product_name), '[\pL\pN]+')) AS token, product_id
    FROM products
)
SELECT token, product_id, count(*)::INT AS term_count,
       count(*) OVER (PARTITION BY token) AS product_count
FROM words
GROUP BY token, product_id
