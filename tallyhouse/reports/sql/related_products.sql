SELECT p.product_id,
       (row_number() OVER (PARTITION BY p.product_id ORDER BY other.product_id))::INT AS slot,
       category_id, other.product_id AS related_product_id
FROM products p
JOIN (SELECT * FROM products
      QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY product_id) <= 5) other
    USING (category_id)
WHERE other.product_id <> p.product_id
QUALIFY slot <= 4
