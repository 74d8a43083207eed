WITH solution AS (
    SELECT product_id FROM products EXCEPT SELECT product_id FROM order_items
), answers AS (
    SELECT 1 AS answer_no, product_id FROM products
    WHERE product_id NOT IN (SELECT product_id FROM order_items)
    UNION ALL
    SELECT 2, * FROM (SELECT product_id FROM products EXCEPT SELECT product_id FROM order_headers)
    UNION ALL
    SELECT 3, product_id FROM order_items
), counts AS (
    SELECT answer_no, (SELECT count(*) FROM solution) AS expected_rows,
           count(a.product_id) AS actual_rows, count(DISTINCT s.product_id) AS shared
    FROM (VALUES (1), (2), (3)) AS numbers(answer_no)
    LEFT JOIN answers AS a USING (answer_no)
    LEFT JOIN solution AS s ON s.product_id = a.product_id
    GROUP BY answer_no
)
SELECT answer_no,
       if(shared = expected_rows AND shared = actual_rows, 'correct', 'wrong') AS verdict,
       expected_rows, actual_rows,
       expected_rows - shared AS missing_rows, actual_rows - shared AS extra_rows
FROM counts
UNION ALL VALUES (4, 'refused', NULL, NULL, NULL, NULL), (5, 'error', NULL, NULL, NULL, NULL)
