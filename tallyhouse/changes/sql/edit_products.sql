WITH valid AS (
    SELECT DISTINCT *,
           first(product_id) OVER (PARTITION BY product_name ORDER BY requested_at, request_id)
               AS first_to_ask
    FROM requests
    WHERE request_type = 'update_product' AND length(product_name) <= 50
      AND price >= 0 AND cogs >= 0 AND product_id IN (SELECT product_id FROM products)
      AND category_id IN (SELECT category_id FROM categories)
), accepted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS edits
    FROM valid v
    WHERE if(product_name IN (SELECT product_name FROM products),
             EXISTS (FROM products
                     WHERE product_id = v.product_id AND product_name = v.product_name),
             product_id = first_to_ask)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY requested_at, request_id) = edits
)
SELECT product_id, coalesce(a.product_name, p.product_name) AS product_name,
       coalesce(a.price, p.price) AS price, coalesce(a.cogs, p.cogs) AS cogs,
       coalesce(a.category_id, p.category_id) AS category_id, coalesce(edits, 0) AS edits_applied
FROM products p LEFT JOIN accepted a USING (product_id)
