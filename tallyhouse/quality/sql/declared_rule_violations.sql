WITH counts AS (
    SELECT 'categories' AS entity, unnest([
        ('too_long', 'category_name', count(*) FILTER (length(category_name) > 20)),
        ('repeated', 'category_name', count(*) - count(DISTINCT category_name))]) AS rule
    FROM categories
    UNION ALL SELECT 'sellers', unnest([
        ('too_long', 'seller_name', count(*) FILTER (length(seller_name) > 50))])
    FROM sellers
    UNION ALL SELECT 'customers', unnest([
        ('empty', 'first_name', count(*) FILTER (first_name = '')),
        ('empty', 'last_name', count(*) FILTER (last_name = '')),
        ('too_long', 'first_name', count(*) FILTER (length(first_name) > 20)),
        ('too_long', 'last_name', count(*) FILTER (length(last_name) > 20)),
        ('too_long', 'state', count(*) FILTER (length(state) > 100)),
        ('too_long', 'address', count(*) FILTER (length(address) > 255))])
    FROM customers
    UNION ALL SELECT 'products', unnest([
        ('negative', 'price', count(*) FILTER (price < 0)),
        ('negative', 'cogs', count(*) FILTER (cogs < 0)),
        ('too_long', 'product_name', count(*) FILTER (length(product_name) > 50)),
        ('repeated', 'product_name', count(*) - count(DISTINCT product_name))])
    FROM products
    UNION ALL SELECT 'inventory', unnest([('negative', 'stock', count(*) FILTER (stock < 0))])
    FROM inventory
    UNION ALL SELECT 'order_headers', unnest([
        ('future', 'order_date', count(*) FILTER (order_date > '2025-06-30')),
        ('not_listed', 'order_status',
         count(*) FILTER (order_status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')))])
    FROM order_headers
    UNION ALL SELECT 'order_items', unnest([
        ('negative', 'price_per_unit', count(*) FILTER (price_per_unit < 0)),
        ('negative', 'total_price', count(*) FILTER (total_price < 0)),
        ('not_positive', 'quantity', count(*) FILTER (quantity < 1)),
        ('repeated', 'product_id', count(*) - count(DISTINCT (order_id, product_id)))])
    FROM order_items
    UNION ALL SELECT 'payments', unnest([
        ('not_listed', 'payment_status',
         count(*) FILTER (payment_status NOT IN ('Completed', 'Pending', 'Failed'))),
        ('not_listed', 'payment_mode',
         count(*) FILTER (payment_mode NOT IN ('Credit Card', 'Gift Card', 'PayPal')))])
    FROM payments
    UNION ALL SELECT 'shippings', unnest([
        ('before_shipping', 'return_date', count(*) FILTER (return_date < shipping_date)),
        ('not_listed', 'delivery_status',
         count(*) FILTER (delivery_status NOT IN ('Pending', 'In Transit', 'Delivered')))])
    FROM shippings
)
SELECT rule[1] AS rule_name, rule[2] AS column_name, entity, rule[3] AS violations FROM counts
