WITH listed AS (
    SELECT customer_id,
           [customer_id::TEXT, first_name, last_name, state, address, count(order_id)::TEXT,
            coalesce(max(order_date)::TEXT, '')] AS fields
    FROM customers LEFT JOIN order_headers USING (customer_id)
    GROUP BY customer_id, first_name, last_name, state, address
)
SELECT customer_id,
       array_to_string([if(regexp_matches(f, '[,"\n]'), '"' || replace(f, '"', '""') || '"', f)
                        FOR f IN fields], ',') AS csv_record
FROM listed
