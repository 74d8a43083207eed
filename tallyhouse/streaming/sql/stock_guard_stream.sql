WITH changes AS (
    SELECT DISTINCT change_id, changed_at, change_type, inventory_id, product_id, warehouse_id,
           stock, make_timestamp(epoch_us(changed_at))::DATE AS last_stock_date,
           change_type <> 'DELETE' AND coalesce(stock < 0, true) AS refused
    FROM row_changes
    WHERE entity = 'inventory' AND inventory_id IS NOT NULL
)
SELECT inventory_id, product_id, warehouse_id, stock, last_stock_date,
       (SELECT count(*) FROM changes WHERE refused AND inventory_id = v.inventory_id)
           AS refused_changes
FROM (FROM inventory UNION ALL BY NAME FROM changes WHERE NOT refused) v
QUALIFY row_number() OVER (PARTITION BY inventory_id
                           ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'DELETE'
