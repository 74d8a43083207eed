WITH completed AS (SELECT order_id FROM payments WHERE payment_status = 'Completed')
SELECT (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(*) FROM order_headers) AS total_orders,
       (SELECT count(*) FROM sellers) AS total_sellers,
       (SELECT count(*) FROM categories) AS total_categories,
       coalesce(sum(total_price), 0) AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(total_revenue::DOUBLE / (SELECT nullif(count(*), 0) FROM order_headers), 0)
           AS avg_order_value,
       (SELECT count(*) FROM payments WHERE payment_status = 'Failed') AS failed_payments,
       (SELECT count(*) FROM order_headers ANTI JOIN completed USING (order_id)
        WHERE order_status IN ('Shipped', 'Delivered')) AS unpaid_shipped
FROM order_items JOIN completed USING (order_id)
