WITH named AS (
    SELECT *, regexp_extract_all(lower(product_name), '[\pL\pN]+') AS words FROM products
)
SELECT product_id, product_name, price,
       len([word FOR word IN words IF word = 'product']) / (1 + ln(len(words))) AS relevance
FROM named
WHERE list_contains(words, 'product')
