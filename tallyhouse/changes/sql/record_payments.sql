WITH checked AS (
    SELECT DISTINCT *, coalesce(new_status, 'Completed') AS payment_status,
           coalesce(payment_mode, 'Credit Card') AS paid_by,
           CASE WHEN payment_status NOT IN ('Completed', 'Pending', 'Failed')
                    OR paid_by NOT IN ('Credit Card', 'Gift Card', 'PayPal') THEN 'bad_value'
                WHEN payment_id IS NULL OR order_id IS NULL THEN 'missing_field'
                WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
                WHEN payment_id IN (SELECT payment_id FROM payments) THEN 'duplicate_id'
           END AS refusal
    FROM requests
    WHERE request_type = 'process_payment'
), decided AS (
    SELECT *, coalesce(refusal, if(row_number() OVER rivals = 1, 'added', 'duplicate_id'))
                  AS outcome
    FROM checked
    WINDOW rivals AS (PARTITION BY refusal, payment_id ORDER BY requested_at, request_id)
)
SELECT request_id, outcome, payment_id,
       coalesce(on_date, make_timestamp(epoch_us(requested_at))::DATE) AS payment_date,
       paid_by AS payment_mode, payment_status,
       outcome = 'added' AND payment_status = 'Completed' AND order_status = 'Pending'
           AND row_number() OVER alike = 1 AS ships_order
FROM decided LEFT JOIN order_headers USING (order_id)
WINDOW alike AS (PARTITION BY order_id, outcome, payment_status ORDER BY requested_at, request_id)
