WITH sold AS (
    SELECT category_id, category_name, count(DISTINCT order_id) AS orders,
           sum(quantity)::BIGINT AS units_sold, sum(total_price) AS revenue
    FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id)
    JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
    GROUP BY ALL
)
SELECT *, round(((revenue * 10000000)::HUGEINT
                 // nullif(sum(revenue) OVER () * 100, 0)::HUGEINT)::BIGINT * 0.001, 2)
              AS revenue_share_pct
FROM sold
