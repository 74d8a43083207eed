WITH lines AS (
    SELECT DISTINCT product_id, product_name, category_name,
           sum(total_price) OVER (PARTITION BY product_id) AS product_revenue,
           sum(total_price) OVER (PARTITION BY category_id) AS category_revenue
    FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id)
)
SELECT *, round(((product_revenue * 10000000)::HUGEINT
                 // nullif(category_revenue * 100, 0)::HUGEINT)::BIGINT * 0.001, 2)
              AS pct_of_category
FROM lines
