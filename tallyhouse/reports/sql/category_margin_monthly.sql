SELECT category_id, date_trunc('month', order_date)::DATE AS month_start, category_name,
       sum(total_price) AS revenue, sum(quantity * cogs::DECIMAL(22,2)) AS cost_of_goods,
       revenue - cost_of_goods AS margin,
       round(((margin * 10000000)::HUGEINT // nullif(revenue * 100, 0)::HUGEINT)::DECIMAL(30,0)
             * 0.001, 2) AS margin_pct,
       count(*) FILTER (price_per_unit < cogs) AS loss_lines
FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id)
JOIN order_headers USING (order_id) JOIN payments USING (order_id)
WHERE payment_status = 'Completed'
GROUP BY category_id, month_start, category_name
