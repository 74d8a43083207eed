WITH deltas AS (
    SELECT DISTINCT change_id, product_id,
           coalesce(quantity, 0)::BIGINT - coalesce(old_quantity, 0) AS units,
           coalesce(total_price, 0) - coalesce(old_total_price, 0) AS revenue,
           make_timestamp(epoch_us(changed_at))::DATE AS sale_date
    FROM row_changes
    WHERE entity = 'order_items'
)
SELECT change_id, category_id, product_id, units AS quantity, revenue, sale_date
FROM deltas JOIN products USING (product_id)
WHERE units <> 0 OR revenue <> 0
