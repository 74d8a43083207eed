WITH changes AS (
    SELECT DISTINCT change_id, change_type, make_timestamp(epoch_us(changed_at))::DATE AS day,
           make_timestamp(epoch_us(published_at)) >= day + INTERVAL 48 HOUR AS late
    FROM row_changes
    WHERE entity = 'order_headers'
)
SELECT day AS activity_date,
       count(*) FILTER (NOT late AND change_type = 'INSERT') AS inserts,
       count(*) FILTER (NOT late AND change_type = 'UPDATE') AS updates,
       count(*) FILTER (NOT late AND change_type = 'DELETE') AS deletes,
       count(*) FILTER (late) AS late_changes
FROM changes
GROUP BY day
