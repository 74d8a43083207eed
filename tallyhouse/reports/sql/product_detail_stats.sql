WITH sold AS (
    SELECT i.product_id, sum(quantity)::BIGINT AS units, sum(total_price) AS takings,
           count(DISTINCT order_id) AS paid_orders, avg(price_per_unit) AS mean_price
    FROM order_items i JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
    GROUP BY ALL
), held AS (SELECT product_id, sum(stock)::BIGINT AS on_hand FROM inventory GROUP BY ALL)
SELECT product_id, product_name, price, cogs, category_name,
       coalesce(on_hand, 0) AS total_stock, total_stock > 0 AS in_stock,
       (SELECT count(*) FROM order_items WHERE product_id = p.product_id) AS times_ordered,
       coalesce(units, 0) AS units_sold, coalesce(takings, 0) AS revenue,
       coalesce(paid_orders, 0) AS orders, coalesce(mean_price, 0) AS avg_unit_price
FROM products p LEFT JOIN categories USING (category_id)
LEFT JOIN held USING (product_id) LEFT JOIN sold USING (product_id)
