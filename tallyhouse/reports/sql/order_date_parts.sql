WITH aged AS (
    SELECT *, age(TIMESTAMP '2025-06-30', order_date::TIMESTAMP) AS span FROM order_headers
)
SELECT order_id, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       dayofweek(order_date)::INT AS day_of_week, dayname(order_date) AS weekday_name,
       year(span)::INT AS age_years, month(span)::INT AS age_months, day(span)::INT AS age_days
FROM aged
