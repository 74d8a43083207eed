WITH asked AS (
    SELECT request_id, requested_at, order_id,
           coalesce(return_date, make_timestamp(epoch_us(requested_at))::DATE) AS day
    FROM requests WHERE request_type = 'return_product'
), winners AS (
    FROM asked a
    WHERE NOT EXISTS (FROM shippings WHERE order_id = a.order_id AND shipping_date > a.day)
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT shipping_id, order_id, shipping_date, coalesce(day, return_date) AS return_date,
       if(day IS NULL, delivery_status, 'Delivered') AS delivery_status, request_id
FROM shippings LEFT JOIN winners USING (order_id)
