WITH pointers(entity, row_id, column_name, missing_id) AS (
    SELECT 'products', product_id, 'category_id', category_id FROM products
    UNION ALL SELECT 'inventory', inventory_id, 'product_id', product_id FROM inventory
    UNION ALL SELECT 'order_headers', order_id, 'customer_id', customer_id FROM order_headers
    UNION ALL SELECT 'order_headers', order_id, 'seller_id', seller_id FROM order_headers
    UNION ALL SELECT 'order_headers', order_id, 'product_id', product_id FROM order_headers
    UNION ALL SELECT 'order_items', order_item_id, 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', order_item_id, 'product_id', product_id FROM order_items
    UNION ALL SELECT 'payments', payment_id, 'order_id', order_id FROM payments
    UNION ALL SELECT 'shippings', shipping_id, 'order_id', order_id FROM shippings
), targets(column_name, missing_id) AS (
    SELECT 'category_id', category_id FROM categories
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'seller_id', seller_id FROM sellers
    UNION ALL SELECT 'order_id', order_id FROM order_headers
)
SELECT * FROM pointers ANTI JOIN targets USING (column_name, missing_id)
