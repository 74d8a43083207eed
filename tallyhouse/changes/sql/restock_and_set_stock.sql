WITH accepted AS (
    SELECT *, request_type = 'update_stock' AS sets,
           count(*) FILTER (request_type = 'update_stock') OVER (
               PARTITION BY product_id ORDER BY requested_at, request_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) > 0 AS overridden
    FROM (SELECT DISTINCT * FROM requests)
    WHERE request_type = 'restock_product' AND quantity >= 1
       OR request_type = 'update_stock' AND quantity >= 0
), net AS (
    SELECT product_id, bool_or(sets) AS was_set, sum(quantity) FILTER (NOT overridden) AS units,
           make_timestamp(epoch_us(max(requested_at)))::DATE AS day, count(*) AS applied
    FROM accepted GROUP BY product_id
)
SELECT inventory_id, product_id, warehouse_id,
       (if(was_set, 0, stock) + coalesce(units, 0))::BIGINT AS stock,
       coalesce(day, last_stock_date) AS last_stock_date, coalesce(applied, 0) AS requests_applied
FROM inventory LEFT JOIN net USING (product_id)
