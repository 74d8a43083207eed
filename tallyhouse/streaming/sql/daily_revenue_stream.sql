SELECT order_date, count(DISTINCT order_id) AS orders, sum(total_price) AS revenue
FROM order_items JOIN order_headers USING (order_id) JOIN payments USING (order_id)
WHERE payment_status = 'Completed'
GROUP BY order_date
