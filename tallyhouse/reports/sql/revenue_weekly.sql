SELECT strftime(date_trunc('week', order_date), '%Y-%m-%d') AS week_start,
       sum(total_price) AS revenue
FROM order_items JOIN order_headers USING (order_id)
GROUP BY ALL
