SELECT state, count(order_id) > 0 AS has_orders
FROM customers LEFT JOIN order_headers USING (customer_id)
GROUP BY state
