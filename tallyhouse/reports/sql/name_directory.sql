SELECT DISTINCT entry_name
FROM (SELECT seller_name FROM sellers UNION ALL SELECT product_name FROM products) names(entry_name)
