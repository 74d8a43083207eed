WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY order_date DESC, order_id DESC) - 1 AS earlier
    FROM order_headers
)
SELECT order_id, earlier // 50 + 1 AS page_no, (earlier % 50 + 1)::INT AS place, order_date,
       order_status, first_name || ' ' || last_name AS customer_name, product_name, seller_name,
       (SELECT coalesce(sum(total_price), 0) FROM order_items WHERE order_id = listed.order_id)
           AS order_total
FROM listed LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
LEFT JOIN sellers USING (seller_id)
