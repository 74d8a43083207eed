SELECT customer_id, concat(first_name, ' ', last_name) AS customer_name, state,
       count(DISTINCT order_id) AS order_count, coalesce(sum(total_price), 0) AS lifetime_value,
       max(order_date) AS last_order_date,
       round((lifetime_value * 1000)::BIGINT // nullif(count(total_price), 0) * 0.001, 2)
           AS avg_order_value,
       (ntile(4) OVER (ORDER BY lifetime_value, customer_id))::INT AS value_quartile
FROM customers LEFT JOIN order_headers USING (customer_id) LEFT JOIN order_items USING (order_id)
LEFT JOIN (FROM payments WHERE payment_status = 'Completed') USING (order_id)
GROUP BY customer_id, customer_name, state
