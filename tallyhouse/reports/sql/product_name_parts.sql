SELECT product_id, upper(replace(product_name, 'ß', 'SS')) AS upper_name,
       length(product_name)::INT AS name_length, product_name[:5] AS first_five,
       product_name[-3:] AS last_three, strpos(product_name, '_')::INT AS first_underscore_pos,
       string_split(product_name, '_')[1] AS first_segment
FROM products
