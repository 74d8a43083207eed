SELECT order_date, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_price) AS revenue, sum(quantity)::BIGINT AS units
FROM order_items JOIN order_headers USING (order_id) JOIN payments USING (order_id)
WHERE payment_status = 'Completed'
GROUP BY order_date
