WITH RECURSIVE shelves AS (
    SELECT product_id, min(stock) AS stock FROM inventory GROUP BY product_id
), checked AS (
    SELECT request_id, requested_at, product_id, quantity, p.price,
           row_number() OVER (PARTITION BY product_id ORDER BY requested_at, request_id) AS turn,
           CASE WHEN payment_mode NOT IN ('Credit Card', 'Gift Card', 'PayPal')
                    THEN 'bad_payment_mode'
                WHEN coalesce(quantity < 1, true) THEN 'bad_quantity'
                WHEN p.price IS NULL THEN 'unknown_product'
                WHEN stock IS NULL THEN 'no_inventory' END AS early,
           CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN s.seller_id IS NULL THEN 'unknown_seller' END AS late
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'place_order')
    LEFT JOIN products p USING (product_id) LEFT JOIN shelves USING (product_id)
    LEFT JOIN customers c USING (customer_id) LEFT JOIN sellers s USING (seller_id)
), walk(product_id, turn, stock) AS (
    SELECT product_id, 1, stock FROM shelves
    UNION ALL
    SELECT product_id, turn + 1,
           if(coalesce(early, late) IS NULL AND quantity <= stock, stock - quantity, stock)
    FROM walk JOIN checked USING (product_id, turn)
), decided AS (
    SELECT *, coalesce(early, if(stock < quantity, 'insufficient_stock', late), 'placed') AS outcome
    FROM checked LEFT JOIN walk USING (product_id, turn)
)
SELECT request_id, outcome,
       CASE WHEN outcome = 'placed' THEN
           row_number() OVER (PARTITION BY outcome ORDER BY requested_at, request_id)
           + coalesce((SELECT max(order_id) FROM order_headers), 0) END AS order_id,
       CASE WHEN outcome = 'placed' THEN quantity * price::DECIMAL(22,2) END AS total_price,
       CASE WHEN outcome = 'placed' THEN stock - quantity END AS stock_left
FROM decided
