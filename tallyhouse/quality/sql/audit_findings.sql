SELECT 'shipped_not_paid' AS finding,
       (row_number() OVER (ORDER BY order_id, payment_id))::INT AS place, order_id AS row_id,
       payment_status AS label, NULL::DECIMAL(12,2) AS margin, NULL::BIGINT AS occurrences
FROM order_headers LEFT JOIN payments USING (order_id)
WHERE order_status IN ('Shipped', 'Delivered') AND coalesce(payment_status <> 'Completed', true)
QUALIFY place <= 5
UNION ALL
SELECT 'below_cost', (row_number() OVER (ORDER BY price - cogs, product_id))::INT AS place,
       product_id, product_name, price - cogs, NULL
FROM products WHERE price < cogs
QUALIFY place <= 5
UNION ALL
SELECT 'duplicate_seller_name',
       (row_number() OVER (ORDER BY count(*) DESC, seller_name))::INT AS place,
       NULL, seller_name, NULL, count(*)
FROM sellers GROUP BY seller_name HAVING count(*) > 1
QUALIFY place <= 5
UNION ALL
SELECT 'payment_status', (row_number() OVER (ORDER BY count(*) DESC, payment_status))::INT,
       NULL, payment_status, NULL, count(*)
FROM payments GROUP BY payment_status
