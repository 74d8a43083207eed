WITH RECURSIVE pool AS (
    SELECT *, sum(stock) OVER (PARTITION BY product_id ORDER BY warehouse_id, inventory_id) AS upto
    FROM inventory WHERE stock > 0
), queue AS (
    SELECT request_id, product_id, quantity,
           row_number() OVER (PARTITION BY product_id ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM requests WHERE request_type = 'place_order' AND quantity >= 1)
), walk(product_id, turn, taken, pooled) AS (
    SELECT product_id, 1, 0::BIGINT, max(upto) FROM pool GROUP BY product_id
    UNION ALL
    SELECT product_id, turn + 1, if(taken + quantity <= pooled, taken + quantity, taken), pooled
    FROM walk JOIN queue USING (product_id, turn)
)
SELECT request_id, inventory_id, product_id, warehouse_id,
       (least(taken + quantity, upto) - greatest(taken, upto - stock))::INT AS units,
       (upto - least(taken + quantity, upto))::INT AS stock_left
FROM queue JOIN walk USING (product_id, turn) JOIN pool USING (product_id)
WHERE taken + quantity <= pooled AND taken < upto AND taken + quantity > upto - stock
