"""DuckDB reference queries for the ``spelling`` jobs."""

from gramfold.queries.inputs_sql import INPUTS, TRIGRAM_COLUMNS, one_edit_apart

# Prefilter: one edit cannot change both the first and last characters of a multi-character word.
_SAME_END = "(left(a.w3, 1) = left(b.w3, 1) OR right(a.w3, 1) = right(b.w3, 1))"
_NEAR = f"CASE WHEN {_SAME_END} THEN {one_edit_apart('a.w3', 'b.w3')} END"

COMPARE_VARIANTS = f"""{INPUTS}
SELECT pair_id, a.r AS r_a, b.r AS r_b, a.p AS p_a, b.p AS p_b, a.p / nullif(b.p, 0) AS ratio,
       sign(a.r - b.r) * sign(a.p - b.p) < 0 AS inverted
FROM variant_pairs
LEFT JOIN model a ON a.w1 = a_w1 AND a.w2 = a_w2 AND a.w3 = a_w3
LEFT JOIN model b ON b.w1 = b_w1 AND b.w2 = b_w2 AND b.w3 = b_w3"""

FIND_SPELLING_VARIANTS = f"""{INPUTS},
words AS (FROM model WHERE length(w3) >= 3)
SELECT w1, w2, a.w3 AS common_word, b.w3 AS rare_word, a.r AS r_common, b.r AS r_rare,
       a.p AS p_common, b.p AS p_rare, b.r < a.r AND b.p > a.p AS inverted
FROM words a JOIN words b USING (w1, w2)
WHERE (a.r > b.r OR a.r = b.r AND a.w3 < b.w3) AND {_NEAR}"""

CORRECT_SENTENCE_SPELLING = f"""{INPUTS},
written AS (
    SELECT positions.*, coalesce(r, 0) AS word_count
    FROM positions LEFT JOIN all_counts USING ({TRIGRAM_COLUMNS}) WHERE length(w3) >= 3)
SELECT sentence_id, position, a.w3 AS word, word_count, b.w3 AS suggestion, r AS suggestion_count
FROM written a JOIN all_counts b USING (w1, w2)
WHERE r >= 5 * (word_count + 1) AND {_NEAR}
QUALIFY row_number() OVER (PARTITION BY sentence_id, position ORDER BY r DESC, b.w3) = 1"""

VARIANT_GROUPS = f"""{INPUTS},
links AS (
    SELECT unnest([a, b]) AS x, unnest([b, a]) AS y
    FROM (SELECT [a_w1, a_w2, a_w3] AS a, [b_w1, b_w2, b_w3] AS b FROM variant_pairs)
    WHERE list_count(a || b) = 6),
reach AS (
    SELECT DISTINCT x, x AS y FROM links
    UNION SELECT reach.x, links.y FROM reach JOIN links ON links.x = reach.y),
sized AS (SELECT [{TRIGRAM_COLUMNS}] AS words, r FROM all_counts),
members AS (
    SELECT x, y, coalesce(own.r, 0) AS r, coalesce(other.r, 0) AS other_r
    FROM reach LEFT JOIN sized own ON own.words = x LEFT JOIN sized other ON other.words = y)
SELECT x[1] AS w1, x[2] AS w2, x[3] AS w3, r, y[1] AS best_w1, y[2] AS best_w2, y[3] AS best_w3,
       count(*) OVER (PARTITION BY x) AS group_size,
       (sum(other_r) OVER (PARTITION BY x))::BIGINT AS group_r
FROM members QUALIFY row_number() OVER (PARTITION BY x ORDER BY other_r DESC, y) = 1"""
