WITH paid AS (
    SELECT order_id, order_status AS given,
           min(payment_date) FILTER (payment_status = 'Completed') AS first_paid_date,
           given = 'Pending' AND first_paid_date IS NOT NULL AS moved
    FROM order_headers LEFT JOIN payments USING (order_id)
    GROUP BY order_id, order_status
)
SELECT order_id, if(moved, 'Shipped', given) AS order_status, moved, first_paid_date FROM paid
