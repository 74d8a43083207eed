SELECT order_id, order_date, customer_id, order_status
FROM order_headers ANTI JOIN (FROM payments WHERE payment_status = 'Completed') USING (order_id)
WHERE order_status <> 'Cancelled'
