WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM order_headers
), lines AS (
    SELECT order_date AS day, i.* FROM order_items i JOIN order_headers USING (order_id)
), debuts AS (
    SELECT min(order_date) AS day FROM order_headers JOIN customers USING (customer_id)
    GROUP BY customer_id
), leaders AS (
    SELECT day, category_name
    FROM lines JOIN products USING (product_id) JOIN categories USING (category_id)
    GROUP BY day, category_name
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY sum(total_price) DESC, category_name) = 1
)
SELECT days.day AS snapshot_date, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(total_price), 0) AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       round((total_revenue * 1000)::BIGINT // greatest(total_orders, 1) * 0.001, 2)
           AS avg_order_value,
       (SELECT count(*) FROM debuts WHERE debuts.day = days.day) AS new_customers,
       any_value(category_name) AS top_category
FROM days LEFT JOIN lines USING (day) LEFT JOIN leaders USING (day)
GROUP BY days.day
