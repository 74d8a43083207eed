SELECT DISTINCT first_name, last_name, state,
       count(*) OVER (PARTITION BY first_name, last_name, state) AS occurrences
FROM customers
QUALIFY occurrences > 1
