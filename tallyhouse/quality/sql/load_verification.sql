SELECT 'rows' AS measure, 'categories' AS entity, count(category_id) AS row_total FROM categories
UNION ALL SELECT 'rows', 'sellers', count(seller_id) FROM sellers
UNION ALL SELECT 'rows', 'customers', count(customer_id) FROM customers
UNION ALL SELECT 'rows', 'products', count(product_id) FROM products
UNION ALL SELECT 'rows', 'inventory', count(inventory_id) FROM inventory
UNION ALL SELECT 'rows', 'order_headers', count(order_id) FROM order_headers
UNION ALL SELECT 'rows', 'order_items', count(order_item_id) FROM order_items
UNION ALL SELECT 'rows', 'payments', count(payment_id) FROM payments
UNION ALL SELECT 'rows', 'shippings', count(shipping_id) FROM shippings
UNION ALL SELECT 'orphans', 'order_items', count(*)
    FROM order_items ANTI JOIN order_headers USING (order_id)
UNION ALL SELECT 'orphans', 'payments', count(*)
    FROM payments ANTI JOIN order_headers USING (order_id)
UNION ALL SELECT 'orphans', 'shippings', count(*)
    FROM shippings ANTI JOIN order_headers USING (order_id)
