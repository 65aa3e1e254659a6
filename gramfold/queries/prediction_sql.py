"""DuckDB reference queries for the ``prediction`` jobs."""

from gramfold.queries.inputs_sql import INPUTS, TRIGRAM_COLUMNS

TOP_NEXT_WORDS = f"""{INPUTS}
SELECT w1, w2, (row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3))::INT AS rank, w3, r, p
FROM model QUALIFY rank <= 3"""

LOOKUP_CONTINUATIONS = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, r, p FROM model m
WHERE EXISTS (FROM requests q WHERE q.w1 = m.w1 AND (q.w2 IS NULL OR q.w2 = m.w2))"""

BACKOFF_SUGGESTIONS = f"""{INPUTS},
level2 AS (FROM model QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3) <= 3),
level1 AS (
    SELECT w2, w3, sum(r) AS n FROM model GROUP BY w2, w3
    QUALIFY row_number() OVER (PARTITION BY w2 ORDER BY n DESC, w3) <= 3),
level0 AS (SELECT w3, sum(r) AS n FROM model GROUP BY w3 ORDER BY n DESC, w3 LIMIT 3),
offers AS (
    SELECT request_id, w3 AS word, 2 AS level, p AS score FROM requests JOIN level2 USING (w1, w2)
    UNION ALL
    SELECT request_id, w3, 1, n / (FROM corpus_size)
    FROM requests q JOIN level1 ON level1.w2 = coalesce(q.w2, q.w1)
    UNION ALL
    SELECT request_id, w3, 0, n / (FROM corpus_size)
    FROM (SELECT request_id, unnest((SELECT list(level0) FROM level0), recursive := true)
          FROM requests))
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, word))::INT AS rank,
       word, level, score
FROM (FROM offers QUALIFY level = max(level) OVER (PARTITION BY request_id))"""

COMPLETE_TYPED_WORD = f"""{INPUTS}
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY p DESC, w3))::INT AS rank, w3, p
FROM requests JOIN published USING (w1, w2)
WHERE typed != '' AND starts_with(w3, typed) QUALIFY rank <= 3"""

SAMPLE_PHRASES = f"""{INPUTS},
choices AS (
    SELECT *, sum(r) OVER (PARTITION BY w1, w2 ORDER BY w3) AS high,
           sum(r) OVER (PARTITION BY w1, w2) AS total
    FROM all_counts),
walks AS (
    SELECT request_id, 0 AS step, w1, w2 FROM requests
    UNION ALL
    SELECT request_id, step + 1, w2, w3 FROM walks JOIN choices USING (w1, w2)
    WHERE step < 8
      AND ('0x' || left(md5(concat_ws(' ', 42, request_id, step + 1)), 15))::BIGINT % total
          BETWEEN high - r AND high - 1)
SELECT request_id, step, w2 AS word FROM walks WHERE step > 0"""
