WITH checked AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(requested_at))::DATE AS day,
           coalesce(on_date, day) AS order_date, coalesce(new_status, 'Pending') AS order_status,
           CASE WHEN order_status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
                    THEN 'bad_status'
                WHEN list_count([order_id, customer_id, seller_id, product_id]) < 4
                    THEN 'missing_field'
                WHEN order_date > day THEN 'future_date'
                WHEN customer_id NOT IN (SELECT customer_id FROM customers)
                    OR seller_id NOT IN (SELECT seller_id FROM sellers)
                    OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_reference'
                WHEN order_id IN (SELECT order_id FROM order_headers) THEN 'duplicate_id'
           END AS refusal
    FROM requests
    WHERE request_type = 'add_order'
)
SELECT request_id,
       coalesce(refusal, if(row_number() OVER rivals = 1, 'added', 'duplicate_id')) AS outcome,
       order_id, order_date, order_status
FROM checked
WINDOW rivals AS (PARTITION BY refusal, order_id ORDER BY requested_at, request_id)
