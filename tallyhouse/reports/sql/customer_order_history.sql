SELECT order_id, customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC)
           AS place,
       order_date, order_status, product_name, seller_name
FROM order_headers JOIN products USING (product_id) JOIN sellers USING (seller_id)
