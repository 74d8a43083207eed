WITH decided AS (
    SELECT DISTINCT *,
           CASE WHEN coalesce(quantity < 0, true) THEN 'bad_stock'
                WHEN product_id IN (SELECT product_id FROM products) THEN 'added'
                ELSE 'unknown_product' END AS outcome
    FROM requests
    WHERE request_type = 'add_inventory'
)
SELECT request_id, outcome,
       CASE WHEN outcome = 'added' THEN
           row_number() OVER (PARTITION BY outcome ORDER BY requested_at, request_id)
           + coalesce((SELECT max(inventory_id) FROM inventory), 0) END AS inventory_id,
       product_id, quantity AS stock, coalesce(warehouse_id, 1) AS warehouse_id,
       coalesce(on_date, make_timestamp(epoch_us(requested_at))::DATE) AS last_stock_date
FROM decided
