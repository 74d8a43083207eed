SELECT product_id, product_name, price
FROM products
WHERE price >= 50 AND price <= 100 AND regexp_matches(product_name, '[Pp][Rr][Oo]')
