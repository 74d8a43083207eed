SELECT order_id, 'INSERT' AS action, NULL AS old_status, order_status AS new_status
FROM order_headers
UNION
SELECT order_id, 'UPDATE', 'Pending', 'Shipped'
FROM order_headers JOIN payments USING (order_id)
WHERE order_status = 'Pending' AND payment_status = 'Completed'
