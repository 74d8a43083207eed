WITH decided AS (
    SELECT request_id, order_id,
           CASE WHEN order_status IS NULL THEN 'unknown_order'
                WHEN request_type = 'cancel_order' THEN 'marked'
                WHEN order_status = 'Cancelled'
                    OR bool_or(request_type = 'cancel_order') OVER so_far
                    THEN 'already_cancelled'
                WHEN order_status = 'Delivered' THEN 'already_delivered'
                WHEN row_number() OVER so_far > 1 THEN 'already_cancelled'
                ELSE 'cancelled' END AS outcome
    FROM (SELECT DISTINCT * FROM requests
          WHERE request_type IN ('cancel_order', 'cancel_and_restock'))
    LEFT JOIN order_headers USING (order_id)
    WINDOW so_far AS (PARTITION BY order_id ORDER BY requested_at, request_id)
)
SELECT *, (SELECT coalesce(sum(quantity), 0)::BIGINT
           FROM order_items SEMI JOIN inventory USING (product_id)
           WHERE order_id = d.order_id AND d.outcome = 'cancelled') AS units_returned
FROM decided d
