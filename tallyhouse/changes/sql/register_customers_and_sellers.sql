WITH decided AS (
    SELECT DISTINCT *, request_type = 'add_customer' AS buyer,
           CASE WHEN NOT buyer AND seller_name IS NULL THEN 'missing_name'
                WHEN NOT buyer THEN if(length(seller_name) > 50, 'too_long', 'added')
                WHEN '' IN (coalesce(first_name, ''), coalesce(last_name, '')) THEN 'missing_name'
                WHEN length(first_name) > 20 OR length(last_name) > 20 OR length(state) > 100
                     OR length(address) > 255 THEN 'too_long'
                ELSE 'added' END AS outcome
    FROM requests
    WHERE request_type IN ('add_customer', 'add_seller')
)
SELECT request_id, request_type, outcome,
       CASE WHEN outcome = 'added' THEN
           row_number() OVER (PARTITION BY buyer, outcome ORDER BY requested_at, request_id)
           + coalesce(if(buyer, (SELECT max(customer_id) FROM customers),
                                (SELECT max(seller_id) FROM sellers)), 0) END AS new_id,
       CASE WHEN buyer AND outcome = 'added' THEN coalesce(state, 'Unknown') END AS state,
       CASE WHEN buyer AND outcome = 'added' THEN coalesce(address, 'Unknown') END AS address
FROM decided
