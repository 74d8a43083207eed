SELECT category_id, warehouse_id, category_name,
       (SELECT coalesce(sum(stock), 0)::BIGINT FROM inventory JOIN products USING (product_id)
        WHERE category_id = c.category_id AND warehouse_id = w.warehouse_id) AS total_stock
FROM categories c, (SELECT warehouse_id FROM inventory GROUP BY warehouse_id) w
