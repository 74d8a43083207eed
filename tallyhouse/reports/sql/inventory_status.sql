SELECT inventory_id, product_id, product_name, category_name, stock, warehouse_id, last_stock_date,
       CASE WHEN stock > 30 THEN 'HEALTHY' WHEN stock > 10 THEN 'LOW - plan reorder'
            WHEN stock <> 0 THEN 'CRITICAL - reorder now' ELSE 'OUT OF STOCK' END AS stock_level,
       rank() OVER (PARTITION BY warehouse_id ORDER BY stock) AS warehouse_stock_rank
FROM inventory JOIN products USING (product_id) JOIN categories USING (category_id)
