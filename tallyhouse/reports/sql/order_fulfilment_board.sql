WITH board AS (
    SELECT order_id, order_date, order_status,
           (SELECT delivery_status FROM shippings AS s WHERE s.order_id = o.order_id
            ORDER BY shipping_date DESC, shipping_id DESC LIMIT 1) AS delivery_status,
           (SELECT min(payment_date) FROM payments AS p
            WHERE p.order_id = o.order_id AND payment_status = 'Completed') AS paid_date,
           (SELECT min(shipping_date) FROM shippings AS s
            WHERE s.order_id = o.order_id) AS shipped_date,
           (SELECT max(return_date) FROM shippings AS s
            WHERE s.order_id = o.order_id) AS return_date
    FROM order_headers AS o
)
SELECT order_id,
       row_number() OVER (ORDER BY
           list_position(['Pending', 'Shipped', 'Delivered', 'Cancelled'], order_status) NULLS LAST,
           order_status NULLS LAST,
           list_position(['Pending', 'In Transit', 'Delivered'], delivery_status) NULLS LAST,
           delivery_status NULLS LAST, paid_date NULLS LAST, order_id) AS place,
       * EXCLUDE (order_id), (shipped_date - order_date)::INTEGER AS days_to_ship
FROM board
