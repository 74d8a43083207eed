WITH merged_orders AS (
    SELECT customer_id
    FROM (FROM order_headers UNION ALL BY NAME FROM row_changes WHERE entity = 'order_headers')
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'DELETE'
), merged_lines AS (
    SELECT product_id, quantity, total_price
    FROM (FROM order_items UNION ALL BY NAME FROM row_changes WHERE entity = 'order_items')
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'DELETE'
), changes AS (
    SELECT DISTINCT * FROM row_changes
), lines AS (
    SELECT 'booked' AS side, product_id, quantity::BIGINT AS quantity, total_price FROM order_items
    UNION ALL
    SELECT 'booked', product_id, coalesce(quantity, 0)::BIGINT - coalesce(old_quantity, 0),
           coalesce(total_price, 0) - coalesce(old_total_price, 0)
    FROM changes WHERE entity = 'order_items'
    UNION ALL
    SELECT 'actual', * FROM merged_lines
), amounts AS (
    SELECT 'ledger_units' AS measure, category_id AS subject_id, side, quantity AS amount
    FROM products LEFT JOIN lines USING (product_id)
    UNION ALL
    SELECT 'ledger_revenue', category_id, side, total_price
    FROM products LEFT JOIN lines USING (product_id)
    UNION ALL
    SELECT 'customer_orders', customer_id, 'booked', 1 FROM order_headers
    UNION ALL
    SELECT 'customer_orders', customer_id, 'booked', 1
    FROM changes WHERE entity = 'order_headers' AND change_type = 'INSERT'
    UNION ALL
    SELECT 'customer_orders', customer_id, 'actual', 1 FROM merged_orders
)
SELECT measure, subject_id,
       coalesce(sum(amount) FILTER (side = 'booked'), 0) AS booked,
       coalesce(sum(amount) FILTER (side = 'actual'), 0) AS actual,
       booked - actual AS drift
FROM amounts
WHERE subject_id IS NOT NULL
GROUP BY measure, subject_id
