WITH valued AS (
    SELECT order_date,
           (SELECT coalesce(sum(total_price), 0) FROM order_items WHERE order_id = o.order_id) AS v,
           (SELECT count(*) FROM payments
            WHERE order_id = o.order_id AND payment_status = 'Completed') AS k
    FROM order_headers o
)
SELECT date_trunc('month', order_date)::DATE AS month_start, sum(v) AS ordered_revenue,
       sum(v * least(k, 1)) AS paid_once_revenue, sum(v * k) AS per_payment_revenue,
       sum(v * greatest(k - 1, 0)) AS overstated, count(*) FILTER (k > 1) AS multi_paid_orders
FROM valued
GROUP BY ALL
