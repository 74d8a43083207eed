WITH lines AS (SELECT category_id, total_price FROM order_items JOIN products USING (product_id))
SELECT category_name, sum(total_price) AS revenue,
       revenue * (SELECT count(DISTINCT category_id) FROM lines)
           > (SELECT sum(total_price) FROM lines) AS above_average,
       revenue > 25000 AS above_25000
FROM lines JOIN categories USING (category_id)
GROUP BY category_name
