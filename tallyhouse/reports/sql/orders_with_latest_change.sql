SELECT order_id, o.customer_id, o.order_date, o.order_status, change_type AS last_action, changed_at
FROM order_headers o LEFT JOIN (FROM row_changes WHERE entity = 'order_headers') USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
