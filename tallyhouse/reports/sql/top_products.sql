SELECT p.product_id, product_name, category_name, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_sold, sum(total_price) AS revenue,
       round((sum(price_per_unit) * 1000)::BIGINT // count(*) * 0.001, 2) AS avg_selling_price,
       row_number() OVER (ORDER BY revenue DESC, p.product_id) AS revenue_rank
FROM order_items i JOIN order_headers USING (order_id) JOIN payments USING (order_id)
JOIN products p ON p.product_id = i.product_id JOIN categories USING (category_id)
WHERE payment_status = 'Completed'
GROUP BY p.product_id, product_name, category_name
