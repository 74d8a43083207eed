SELECT customer_id, count(DISTINCT change_id) AS total_orders, max(order_date) AS last_order_date
FROM row_changes
WHERE entity = 'order_headers' AND change_type = 'INSERT' AND customer_id IS NOT NULL
GROUP BY customer_id
