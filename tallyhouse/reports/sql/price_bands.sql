WITH banded AS (
    SELECT price, 1 + (price >= 50)::INT + (price >= 150)::INT + (price >= 300)::INT AS band
    FROM products
)
SELECT ['budget (<50)', 'mid (50-150)', 'premium (150-300)', 'luxury (300+)'][band] AS price_band,
       (row_number() OVER (ORDER BY band))::INT AS place, count(*) AS products,
       round((sum(price) * 1000)::BIGINT // count(*) * 0.001, 2) AS avg_price
FROM banded
GROUP BY band
