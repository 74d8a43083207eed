SELECT order_id, order_date, order_status, count(payment_id) AS payment_attempts
FROM order_headers LEFT JOIN payments USING (order_id)
WHERE order_status IN ('Shipped', 'Delivered')
GROUP BY ALL
HAVING count(*) FILTER (payment_status = 'Completed') = 0
