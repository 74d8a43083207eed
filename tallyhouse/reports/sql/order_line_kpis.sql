WITH lines AS (
    SELECT customer_id, total_price AS amount FROM order_items JOIN order_headers USING (order_id)
)
SELECT count(amount) AS total_order_lines, count(DISTINCT customer_id) AS unique_customers,
       round((sum(amount) * 1000)::BIGINT // count(*) * 0.001, 2) AS avg_line_value,
       min(amount) AS smallest_line, max(amount) AS largest_line, sum(amount) AS grand_total
FROM lines
