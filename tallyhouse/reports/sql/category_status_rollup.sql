SELECT (grouping(c.category_name) + grouping(o.order_status))::INT AS total_level,
       coalesce(c.category_name, '(all)') AS category_name,
       coalesce(o.order_status, '(all)') AS order_status, count(*) AS orders
FROM order_headers o JOIN products USING (product_id) JOIN categories c USING (category_id)
GROUP BY GROUPING SETS ((c.category_name, o.order_status), (c.category_name), ())
