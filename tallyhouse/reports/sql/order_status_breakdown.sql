SELECT order_status, count(*) AS orders,
       list_position(['Pending', 'Shipped', 'Delivered', 'Cancelled'], order_status) AS stage
FROM order_headers
GROUP BY order_status
