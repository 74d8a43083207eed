SELECT * EXCLUDE (return_date) FROM shippings WHERE return_date IS NULL
