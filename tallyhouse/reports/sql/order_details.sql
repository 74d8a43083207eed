SELECT order_item_id, payment_id, shipping_id, order_id, order_date, order_status, customer_id,
       first_name || ' ' || last_name AS customer_name, state AS customer_state,
       seller_id, seller_name, o.product_id, product_name, category_name,
       i.product_id AS item_product_id, quantity, price_per_unit, total_price,
       payment_status, payment_mode, delivery_status
FROM order_headers o JOIN customers USING (customer_id) JOIN sellers USING (seller_id)
JOIN products USING (product_id) JOIN categories USING (category_id)
JOIN order_items i USING (order_id)
LEFT JOIN payments USING (order_id) LEFT JOIN shippings USING (order_id)
