SELECT customer_id, NULL::BIGINT AS order_id, first_name
FROM customers ANTI JOIN order_headers USING (customer_id)
UNION ALL
SELECT NULL, order_id, NULL FROM order_headers ANTI JOIN customers USING (customer_id)
