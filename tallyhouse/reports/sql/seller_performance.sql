SELECT seller_id, seller_name, count(DISTINCT order_id) AS orders,
       coalesce(sum(total_price), 0) AS revenue,
       round((revenue * 1000)::BIGINT // greatest(count(total_price), 1) * 0.001, 2)
           AS avg_order_value,
       dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM sellers LEFT JOIN order_headers USING (seller_id) LEFT JOIN order_items USING (order_id)
LEFT JOIN (FROM payments WHERE payment_status = 'Completed') USING (order_id)
GROUP BY seller_id, seller_name
