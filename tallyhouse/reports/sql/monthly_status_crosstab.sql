SELECT coalesce(month, '(all)') AS month_key, count(*) AS orders,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Shipped') AS shipped,
       count(*) FILTER (status = 'Delivered') AS delivered,
       count(*) FILTER (status = 'Cancelled') AS cancelled
FROM (SELECT strftime(order_date, '%Y-%m') AS month, order_status AS status FROM order_headers)
GROUP BY GROUPING SETS ((month), ())
