SELECT customer_id, first_name, last_name, state, address, count(order_id) AS order_count,
       max(order_date) AS last_order_date,
       (row_number() OVER (ORDER BY customer_id) + 49) // 50 AS page_no
FROM customers LEFT JOIN order_headers USING (customer_id)
GROUP BY customer_id, first_name, last_name, state, address
