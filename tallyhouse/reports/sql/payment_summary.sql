WITH valued AS (
    SELECT *, (SELECT coalesce(sum(total_price), 0) FROM order_items WHERE order_id = p.order_id)
                  AS amount
    FROM payments p
)
SELECT payment_mode, count(*) AS payments,
       sum((payment_status = 'Completed')::INT)::BIGINT AS completed,
       sum((payment_status = 'Pending')::INT)::BIGINT AS pending,
       sum((payment_status = 'Failed')::INT)::BIGINT AS failed, sum(amount) AS volume,
       coalesce(100 * volume::DOUBLE / nullif(sum(volume) OVER (), 0), 0) AS volume_share_pct
FROM valued
GROUP BY payment_mode
