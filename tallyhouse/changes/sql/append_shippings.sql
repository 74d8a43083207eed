WITH checked AS (
    SELECT DISTINCT *, coalesce(new_status, 'Pending') AS delivery_status,
           coalesce(on_date, make_timestamp(epoch_us(requested_at))::DATE) AS shipping_date,
           CASE WHEN delivery_status NOT IN ('Pending', 'In Transit', 'Delivered') THEN 'bad_status'
                WHEN return_date < shipping_date THEN 'return_before_shipping'
                WHEN shipping_id IS NULL OR order_id IS NULL THEN 'missing_field'
                WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
                WHEN shipping_id IN (SELECT shipping_id FROM shippings) THEN 'duplicate_id'
           END AS refusal
    FROM requests
    WHERE request_type = 'add_shipping'
)
SELECT request_id,
       coalesce(refusal, if(row_number() OVER rivals = 1, 'added', 'duplicate_id')) AS outcome,
       shipping_id, shipping_date, return_date, delivery_status
FROM checked
WINDOW rivals AS (PARTITION BY refusal, shipping_id ORDER BY requested_at, request_id)
