SELECT seller_id, if(seller_name = '', 'Unnamed seller', seller_name) AS display_name,
       left(replace(seller_name, '-', ' '), 50) AS cleaned_name
FROM sellers
