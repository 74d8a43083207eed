WITH terms AS (
    SELECT query_text, unnest(string_split(query_text, ' ')) AS token
    FROM (VALUES ('license'), ('rights reserved'), ('tion thre')) queries(query_text)
), words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token FROM documents
), postings AS (
    SELECT doc_id, token, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY token) AS holders,
           sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM words GROUP BY doc_id, token
), corpus AS (
    SELECT count(*) AS n, (SELECT count(*) FROM words) / nullif(n, 0) AS mean_size FROM documents
), scored AS (
    SELECT query_text, doc_id,
           sum(ln(1 + (n - holders + 0.5) / (holders + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM terms JOIN postings USING (token), corpus
    GROUP BY ALL
    HAVING count(*) = len(string_split(query_text, ' '))
)
SELECT query_text, doc_id,
       (row_number() OVER (PARTITION BY query_text ORDER BY score DESC, doc_id))::INT AS place,
       score
FROM scored
QUALIFY place <= 10
