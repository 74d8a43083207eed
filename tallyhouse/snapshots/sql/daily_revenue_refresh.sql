WITH merged_orders AS (
    SELECT order_id, order_date
    FROM (FROM order_headers UNION ALL BY NAME FROM row_changes WHERE entity = 'order_headers')
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'DELETE'
), merged_lines AS (
    SELECT order_id, total_price
    FROM (FROM order_items UNION ALL BY NAME FROM row_changes WHERE entity = 'order_items')
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'DELETE'
)
SELECT order_date, count(DISTINCT order_id) AS orders, coalesce(sum(total_price), 0) AS revenue
FROM merged_lines JOIN merged_orders USING (order_id) JOIN payments USING (order_id)
WHERE payment_status = 'Completed' AND order_date IS NOT NULL
GROUP BY order_date
