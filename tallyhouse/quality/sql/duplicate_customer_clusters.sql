WITH RECURSIVE traits AS (
    SELECT customer_id, [lower(trim(part, ' ')) FOR part IN parts] AS trait
    FROM (SELECT customer_id,
                 unnest([[first_name, last_name, state], [last_name, address]]) AS parts
          FROM customers)
    WHERE NOT list_has_any(trait, ['', 'unknown'])
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM traits a JOIN traits b USING (trait)
), reached(customer_id, here) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
