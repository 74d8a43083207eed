SELECT DISTINCT customer_id, concat(first_name, ' ', last_name) AS customer_name
FROM customers JOIN order_headers USING (customer_id)
WHERE year(order_date) >= 2025
