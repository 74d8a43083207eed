WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN coalesce(product_name, '') = '' OR price IS NULL OR cogs IS NULL
                     OR category_id IS NULL THEN 'missing_field'
                WHEN least(price, cogs) < 0 THEN 'negative_amount'
                WHEN price < cogs THEN 'below_cost'
                WHEN length(product_name) > 50 THEN 'name_too_long'
                WHEN category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown_category'
                WHEN product_name IN (SELECT product_name FROM products) THEN 'duplicate_name'
           END AS refusal
    FROM requests
    WHERE request_type = 'add_product'
), decided AS (
    SELECT *, coalesce(refusal, if(row_number() OVER rivals = 1, 'added', 'duplicate_name'))
                  AS outcome
    FROM checked
    WINDOW rivals AS (PARTITION BY refusal, product_name ORDER BY requested_at, request_id)
)
SELECT request_id, product_name, outcome,
       CASE WHEN outcome = 'added' THEN
           row_number() OVER (PARTITION BY outcome ORDER BY requested_at, request_id)
           + coalesce((SELECT max(product_id) FROM products), 0) END AS product_id
FROM decided
