WITH removals AS (
    SELECT DISTINCT request_id, request_type, (requested_at, request_id) AS turn,
           CASE request_type WHEN 'remove_customer' THEN customer_id
                WHEN 'remove_seller' THEN seller_id WHEN 'remove_product' THEN product_id
                ELSE inventory_id END AS target_id
    FROM requests
    WHERE request_type IN ('remove_customer', 'remove_seller', 'remove_product', 'remove_inventory')
), held(request_type, target_id) AS (
    SELECT 'remove_customer', customer_id FROM customers
    UNION SELECT 'remove_seller', seller_id FROM sellers
    UNION SELECT 'remove_product', product_id FROM products
    UNION SELECT 'remove_inventory', inventory_id FROM inventory
), ordered(request_type, target_id) AS (
    SELECT 'remove_customer', customer_id FROM order_headers
    UNION SELECT 'remove_seller', seller_id FROM order_headers
    UNION SELECT 'remove_product', product_id FROM order_headers
    UNION SELECT 'remove_product', product_id FROM order_items
), blocked AS (
    SELECT request_id FROM removals JOIN ordered USING (request_type, target_id)
    UNION
    SELECT r.request_id
    FROM removals r JOIN inventory i ON i.product_id = r.target_id
    LEFT JOIN removals e
        ON e.request_type = 'remove_inventory' AND e.target_id = i.inventory_id AND e.turn < r.turn
    WHERE r.request_type = 'remove_product' AND e.request_id IS NULL
), removed AS (
    SELECT arg_min(request_id, turn)
    FROM removals JOIN held USING (request_type, target_id) ANTI JOIN blocked USING (request_id)
    GROUP BY request_type, target_id
)
SELECT request_id, request_type, target_id,
       CASE WHEN request_id IN (FROM blocked) THEN 'in_use'
            WHEN request_id IN (FROM removed) THEN 'removed' ELSE 'not_found' END AS outcome
FROM removals
