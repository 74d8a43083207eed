WITH sold AS (
    SELECT i.product_id, sum(total_price) AS revenue
    FROM order_items i JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
    GROUP BY ALL
)
SELECT product_id, (row_number() OVER (ORDER BY revenue DESC, product_id))::INT AS place, revenue,
       product_name, price, cogs, category_name,
       (SELECT coalesce(sum(stock), 0)::BIGINT FROM inventory WHERE product_id = p.product_id)
           AS total_stock
FROM products p JOIN sold USING (product_id) LEFT JOIN categories USING (category_id)
QUALIFY place <= 8
