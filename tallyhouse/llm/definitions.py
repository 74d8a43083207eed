"""Reference DuckDB queries for the corpus output columns that can be expressed in SQL.

Each query specifies the expected result as directly as possible and is not designed to scale.
"""

WORDS_AFTER_PASSAGE_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM docs
), repeats AS (
    SELECT doc_id, place FROM places WHERE place + 19 <= len(words)
    QUALIFY row_number() OVER (
        PARTITION BY array_to_string(words[place : place + 19], ' ') ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(words[place], ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

KNOWN_SECRET_COUNTS_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(
           text,
           '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
           2) IF length(v) >= 6]) AS n_assign,
       len([m FOR m IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(m) >= 20]) AS n_access,
       len([m FOR m IN regexp_extract_all(text, '[0-9a-f]+') IF length(m) >= 24]) AS n_hex
FROM docs
"""

# An id is held out if its CRC-32 modulo 5 is 1. The query computes the CRC bit by bit.
WORD_FREQUENCY_SCORES_SQL = r"""
WITH bits AS (
    SELECT doc_id, text,
           flatten([[(ascii(c) >> b & 1)::BIGINT FOR b IN range(8)]
                    FOR c IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), docs AS (
    SELECT doc_id,
           xor(list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384),
                           4294967295), 4294967295) % 5 = 1 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM bits
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5)
           / (SELECT coalesce(sum(c), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

DECODED_DIGESTS_SQL = """
SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents
"""

BASE_QUALITY_COUNTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM docs
), repeats AS (
    SELECT doc_id, place FROM starts
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[place : place + 4], ' ')) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""
