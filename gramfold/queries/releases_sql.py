"""DuckDB reference queries for the ``releases`` jobs."""

from gramfold.queries.inputs_sql import FILE_ORDER, INPUTS, TRIGRAM_COLUMNS

EXPORT_MODEL = rf"""{INPUTS}
SELECT row_number() OVER (ORDER BY {FILE_ORDER}) AS line_no, {TRIGRAM_COLUMNS}, p
FROM model WHERE w3 != '' AND NOT regexp_matches(w1 || w2 || w3, '[ \t\r\n]')"""

PRUNED_ENCODED_MODEL = f"""{INPUTS},
pruned AS (FROM model WHERE r >= 2 AND p > 0),
ids AS (
    SELECT word, row_number() OVER (ORDER BY sum(r) DESC, word) AS id
    FROM (SELECT r, unnest([{TRIGRAM_COLUMNS}]) AS word FROM pruned) GROUP BY word)
SELECT {TRIGRAM_COLUMNS}, a.id AS id1, b.id AS id2, c.id AS id3, p
FROM pruned JOIN ids a ON a.word = w1 JOIN ids b ON b.word = w2 JOIN ids c ON c.word = w3"""

MODEL_RELEASE_DIFF = f"""{INPUTS}
SELECT w1, w2, old_word, new_word,
       CASE WHEN old_word IS NULL THEN 'added' WHEN new_word IS NULL THEN 'removed'
            WHEN old_word = new_word THEN 'same' ELSE 'changed' END AS status
FROM (SELECT w1, w2, first(w3 ORDER BY p DESC, w3) AS old_word FROM published GROUP BY ALL)
FULL JOIN (SELECT w1, w2, first(w3 ORDER BY p DESC, w3) AS new_word FROM model GROUP BY ALL)
USING (w1, w2)"""

MIX_MODELS = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, coalesce(a, 0) AS p_old, coalesce(b, 0) AS p_new, (p_old + p_new) / 2 AS p_mixed
FROM (SELECT {TRIGRAM_COLUMNS}, p / nullif(sum(p) OVER (), 0) AS a FROM published)
FULL JOIN (SELECT {TRIGRAM_COLUMNS}, p / nullif(sum(p) OVER (), 0) AS b FROM model) USING ({TRIGRAM_COLUMNS})"""

MERGE_DELIVERIES = f"""{INPUTS}
SELECT *, CASE added WHEN 0 THEN 'unchanged' WHEN r THEN 'inserted' ELSE 'updated' END AS status
FROM (SELECT {TRIGRAM_COLUMNS}, sum(occurrences * (1 - fold))::BIGINT AS r0,
             sum(occurrences * fold)::BIGINT AS r1, sum(occurrences)::BIGINT AS r,
             sum(added)::BIGINT AS added
      FROM grown_rows GROUP BY {TRIGRAM_COLUMNS})"""

APPLY_CORRECTIONS = f"""{INPUTS},
winners AS (
    FROM ngram_corrections
    WHERE list_count([{TRIGRAM_COLUMNS}]) = 3 AND year IS NOT NULL AND issued_at IS NOT NULL
      AND (kind = 'delete' OR kind = 'set' AND occurrences > 0)
    QUALIFY row_number() OVER (
        PARTITION BY {TRIGRAM_COLUMNS}, year ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT {TRIGRAM_COLUMNS}, year, occurrences, pages, books, correction_id FROM winners WHERE kind = 'set'
UNION ALL
SELECT {TRIGRAM_COLUMNS}, year, sum(occurrences)::BIGINT, sum(pages)::BIGINT, sum(books)::BIGINT, NULL
FROM valid_rows ANTI JOIN winners USING ({TRIGRAM_COLUMNS}, year) WHERE year IS NOT NULL
GROUP BY {TRIGRAM_COLUMNS}, year"""

INSPECT_SAVED_MODEL = f"""{INPUTS},
sides(pair_id, w1, w2, w3, v1, v2, v3) AS (
    SELECT pair_id, a_w1, a_w2, a_w3, b_w1, b_w2, b_w3 FROM variant_pairs
    UNION SELECT pair_id, b_w1, b_w2, b_w3, a_w1, a_w2, a_w3 FROM variant_pairs),
rivals AS (
    SELECT sides.*, r, p FROM sides LEFT JOIN model o ON o.w1 = v1 AND o.w2 = v2 AND o.w3 = v3),
placed AS (SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3) AS n FROM model)
SELECT {TRIGRAM_COLUMNS}, m.r, m.p, if(n <= 3, n, NULL)::INT AS rank,
       any_value(EXISTS (FROM requests q WHERE q.w1 = m.w1 AND (q.w2 IS NULL OR q.w2 = m.w2)))
         AS requested,
       CASE WHEN m.p = 0 THEN if(has_class, 'no_heldout_mass', 'no_class') END AS zero_cause,
       count(pair_id) AS n_pairs, count(pair_id) FILTER (o.r < m.r AND o.p > m.p) AS n_outscored
FROM placed m LEFT JOIN rivals o USING ({TRIGRAM_COLUMNS}) GROUP BY {TRIGRAM_COLUMNS}, m.r, m.p, n, has_class"""
