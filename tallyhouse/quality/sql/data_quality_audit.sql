WITH checks(check_name, violations) AS (
    SELECT 'orphan_order_items', count(*) FROM order_items ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'orphan_payments', count(*)
        FROM payments ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'orphan_shippings', count(*)
        FROM shippings ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'orphan_products', count(*)
        FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'line_total_mismatch', count(*) FROM order_items
        WHERE total_price - quantity * price_per_unit::DECIMAL(22,2) NOT BETWEEN -0.01 AND 0.01
    UNION ALL SELECT 'negative_price', count(*) FROM products WHERE price < 0
    UNION ALL SELECT 'negative_stock', count(*) FROM inventory WHERE stock < 0
    UNION ALL SELECT 'future_order_date', count(*)
        FROM order_headers WHERE order_date > '2025-06-30'
    UNION ALL SELECT 'duplicate_product_name', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM products GROUP BY product_name)
    UNION ALL SELECT 'duplicate_seller_id', count(*) FILTER (copies > 1)
        FROM (SELECT count(*) AS copies FROM sellers GROUP BY seller_id)
    UNION ALL SELECT 'empty_customer_name', count(*)
        FROM customers WHERE '' IN (first_name, last_name)
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS verdict, max(violations) OVER () = 0 AS all_passed
FROM checks
