WITH changes AS (
    SELECT DISTINCT change_id, order_id, change_type AS action, changed_at,
           if(change_type = 'DELETE', NULL, order_status) AS new_status
    FROM row_changes
    WHERE entity = 'order_headers' AND order_id IS NOT NULL
)
SELECT change_id, order_id, action,
       CASE WHEN action = 'INSERT' THEN NULL WHEN row_number() OVER history = 1 THEN order_status
            ELSE lag(new_status) OVER history END AS old_status,
       new_status, changed_at
FROM changes LEFT JOIN order_headers USING (order_id)
WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, change_id)
