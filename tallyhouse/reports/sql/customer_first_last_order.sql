SELECT order_id, customer_id, order_date,
       first(order_id) OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC)
           AS newest_order,
       first(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS oldest_order
FROM order_headers
