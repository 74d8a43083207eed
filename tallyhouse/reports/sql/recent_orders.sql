SELECT (row_number() OVER newest)::INT AS place, order_id, order_item_id, payment_id, order_date,
       concat(first_name, ' ', last_name) AS customer_name, product_name, total_price,
       order_status, payment_status
FROM order_headers JOIN customers USING (customer_id) JOIN products USING (product_id)
JOIN order_items USING (order_id) LEFT JOIN payments USING (order_id)
WINDOW newest AS (ORDER BY order_date DESC, order_id DESC, order_item_id, payment_id)
QUALIFY place <= 8
