WITH baskets AS (
    SELECT DISTINCT order_id, i.product_id
    FROM order_items i JOIN order_headers USING (order_id) JOIN payments USING (order_id)
    WHERE payment_status = 'Completed'
)
SELECT a.product_id, b.product_id AS related_product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
           AS place,
       count(*) AS shared_orders
FROM baskets a JOIN baskets b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY place <= 4
