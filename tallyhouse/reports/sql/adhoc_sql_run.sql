WITH valued AS (
    SELECT customer_id, state,
           count(DISTINCT order_id) FILTER (order_status = 'Pending') AS pending,
           ntile(4) OVER (ORDER BY coalesce(sum(total_price), 0), customer_id) AS quartile
    FROM customers LEFT JOIN order_headers USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    LEFT JOIN (FROM payments WHERE payment_status = 'Completed') USING (order_id)
    GROUP BY customer_id, state
)
SELECT state, count(*) AS top_quartile_customers, sum(pending)::BIGINT AS pending_orders
FROM valued
WHERE quartile = 4
GROUP BY state
