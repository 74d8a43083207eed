WITH ordered AS (
    SELECT product_id, product_name, sum(quantity)::BIGINT AS quantity_sold,
           sum(quantity * price_per_unit::DECIMAL(22,2)) AS total_sales
    FROM order_items JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT product_id, (row_number() OVER (ORDER BY total_sales DESC, product_id))::INT AS place,
       product_name, quantity_sold, total_sales
FROM ordered
QUALIFY place <= 10
