WITH versions AS (
    FROM order_headers
    UNION ALL BY NAME
    FROM row_changes WHERE entity = 'order_headers' AND order_id IS NOT NULL
), merged AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'DELETE'
)
SELECT order_id,
       CASE WHEN a.order_id IS NULL THEN 'INSERT' WHEN b.order_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS action,
       a.order_status AS old_status, b.order_status AS new_status
FROM order_headers a FULL JOIN merged b USING (order_id)
WHERE (a.order_id, a.order_date, a.customer_id, a.seller_id, a.product_id, a.order_status)
    IS DISTINCT FROM
      (b.order_id, b.order_date, b.customer_id, b.seller_id, b.product_id, b.order_status)
