WITH names(entity, shared_name, id) AS (
    SELECT 'sellers', seller_name, seller_id FROM sellers
    UNION ALL SELECT 'products', product_name, product_id FROM products
    UNION ALL SELECT 'categories', category_name, category_id FROM categories
)
SELECT entity, shared_name, count(*) AS occurrences, min(id) AS lowest_id
FROM names GROUP BY ALL HAVING occurrences > 1
