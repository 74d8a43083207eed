WITH RECURSIVE checked AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           quantity * price::DECIMAL(22,2) AS amount, [order_id, product_id] AS pair,
           EXISTS (FROM order_items WHERE order_id = r.order_id AND product_id = r.product_id)
               AS pair_stored,
           CASE WHEN list_count([order_item_id, order_id, product_id, quantity]) < 4
                    OR price IS NULL THEN 'missing_field'
                WHEN quantity < 1 THEN 'bad_quantity'
                WHEN price < 0 OR amount >= 10000000000 THEN 'bad_price'
                WHEN order_id NOT IN (SELECT order_id FROM order_headers)
                    OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_reference'
                WHEN order_item_id IN (SELECT order_item_id FROM order_items) THEN 'duplicate_id'
           END AS refusal
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'add_order_item') r
), walk(turn, outcome, ids, pairs) AS (
    SELECT 0::BIGINT, '', []::BIGINT[], []::BIGINT[][]
    UNION ALL
    SELECT c.turn,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN list_contains(ids, order_item_id) THEN 'duplicate_id'
                WHEN pair_stored OR list_contains(pairs, pair) THEN 'duplicate_product'
                ELSE 'added' END AS verdict,
           if(verdict = 'added', list_append(ids, order_item_id), ids),
           if(verdict = 'added', list_append(pairs, pair), pairs)
    FROM walk JOIN checked c ON c.turn = walk.turn + 1
)
SELECT request_id, outcome, order_item_id, if(outcome = 'added', amount, NULL) AS total_price
FROM checked JOIN walk USING (turn)
