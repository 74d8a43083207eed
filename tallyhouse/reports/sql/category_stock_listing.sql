SELECT product_id, inventory_id, category_id, product_name, price, warehouse_id, stock,
       last_stock_date
FROM products LEFT JOIN inventory USING (product_id)
