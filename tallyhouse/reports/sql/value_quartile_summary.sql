WITH valued AS (
    SELECT coalesce(sum(total_price), 0) AS worth, (ntile(4) OVER (ORDER BY worth))::INT AS quartile
    FROM customers LEFT JOIN order_headers USING (customer_id)
    LEFT JOIN order_items USING (order_id)
    LEFT JOIN (FROM payments WHERE payment_status = 'Completed') USING (order_id)
    GROUP BY customer_id
)
SELECT quartile, count(*) AS customers, sum(worth) AS total_value FROM valued GROUP BY ALL
