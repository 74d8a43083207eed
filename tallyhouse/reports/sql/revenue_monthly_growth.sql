WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, sum(total_price) AS revenue
    FROM order_items JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
    GROUP BY ALL
)
SELECT strftime(m.month_start, '%Y-%m') AS month_key, m.month_start, m.revenue,
       p.revenue AS prev_month_revenue,
       round((((m.revenue - p.revenue) * 10000000)::HUGEINT
              // nullif(p.revenue * 100, 0)::HUGEINT)::BIGINT * 0.001, 2) AS growth_pct
FROM months m ASOF LEFT JOIN months p ON m.month_start > p.month_start
