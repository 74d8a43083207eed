WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM order_headers
), paid AS (
    SELECT order_date AS day, total_price
    FROM order_items JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
), filled AS (
    SELECT day, coalesce(sum(total_price), 0) AS revenue
    FROM days LEFT JOIN paid USING (day) GROUP BY day
)
SELECT day AS calendar_date, (row_number() OVER (ORDER BY day))::INT AS day_no,
       dayname(day) AS weekday_name, revenue,
       round((sum(revenue) OVER recent * 1000)::BIGINT // count(*) OVER recent * 0.001, 2)
           AS moving_avg_7d
FROM filled
WINDOW recent AS (ORDER BY day ROWS 6 PRECEDING)
