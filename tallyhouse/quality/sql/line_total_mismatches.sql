SELECT * EXCLUDE (product_id), total_price - quantity * price_per_unit::DECIMAL(22,2) AS difference
FROM order_items
WHERE difference NOT BETWEEN -0.01 AND 0.01
