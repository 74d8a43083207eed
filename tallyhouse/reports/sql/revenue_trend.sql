WITH days AS (
    SELECT order_date, sum(total_price) AS revenue
    FROM order_items JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
    GROUP BY ALL
)
SELECT order_date, revenue, sum(revenue) OVER by_date AS running_total,
       round((sum(revenue) OVER recent * 1000)::BIGINT // count(*) OVER recent * 0.001, 2)
           AS moving_avg,
       lag(revenue) OVER by_date AS prev_revenue, revenue - prev_revenue AS day_delta,
       lead(revenue) OVER by_date AS next_revenue
FROM days
WINDOW by_date AS (ORDER BY order_date), recent AS (ORDER BY order_date ROWS 6 PRECEDING)
