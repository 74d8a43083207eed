SELECT seller_id, seller_name, count(DISTINCT order_id) AS total_orders,
       sum(total_price) AS total_revenue,
       round((total_revenue * 1000)::BIGINT // total_orders * 0.001, 2) AS avg_order_value,
       row_number() OVER (ORDER BY total_revenue DESC, seller_id) <= 5 AS top_five
FROM order_items JOIN order_headers USING (order_id) JOIN payments USING (order_id)
JOIN sellers USING (seller_id)
WHERE payment_status = 'Completed'
GROUP BY seller_id, seller_name
