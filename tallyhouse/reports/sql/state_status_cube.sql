WITH placed AS (SELECT state, order_status FROM order_headers JOIN customers USING (customer_id))
SELECT 0 AS total_level, state, order_status, count(*) AS orders FROM placed GROUP BY ALL
UNION ALL SELECT 1, state, '(all statuses)', count(*) FROM placed GROUP BY state
UNION ALL SELECT 2, '(all states)', order_status, count(*) FROM placed GROUP BY order_status
UNION ALL SELECT 3, '(all states)', '(all statuses)', count(*) FROM placed
