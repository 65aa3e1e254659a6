"""DuckDB reference queries for the ``estimation`` jobs."""

from gramfold.queries.inputs_sql import (
    DECADE,
    FILE_ORDER,
    INPUTS,
    TRIGRAM_COLUMNS,
    estimation,
    fold,
)
from gramfold.stop_lists import WESTERN

_N_WORDS = f"(SELECT count(DISTINCT w) FROM (SELECT unnest([{TRIGRAM_COLUMNS}]) AS w FROM model))"

DELETED_ESTIMATION = f"{INPUTS} SELECT {TRIGRAM_COLUMNS}, r, p, has_class FROM model"

FOLD_COUNTS = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, fold, sum(occurrences)::BIGINT AS occurrences FROM kept_rows GROUP BY ALL"""

TRIGRAM_COUNTS = f"{INPUTS} SELECT {TRIGRAM_COLUMNS}, r0, r1, r FROM main_counts"

HELDOUT_PAIRS = f"{INPUTS} SELECT fold, r, r_other FROM main_pairs"

COUNT_OF_COUNTS = f"{INPUTS} SELECT r, n0, n1 FROM main_classes"

HELDOUT_MASS = f"{INPUTS} SELECT r, t01, t10 FROM main_classes"

CLASS_PROBABILITY = f"{INPUTS} SELECT r, n0, n1, t01, t10, p FROM main_classes"

ATTACH_PROBABILITY = f"{INPUTS} FROM model"

SORT_MODEL = f"{INPUTS} SELECT {TRIGRAM_COLUMNS}, r, p FROM model ORDER BY {FILE_ORDER}"

DOCUMENTS_TO_MODEL = rf"""
WITH grams AS (
    SELECT 1900 + (doc_id % 100 + 100) % 100 AS year, 1 AS occurrences,
           unnest(t[1:len(t) - 2]) AS w1, unnest(t[2:len(t) - 1]) AS w2, unnest(t[3:]) AS w3
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS t FROM documents)
    WHERE len(t) >= 3),
folded AS (SELECT *, {fold()} AS fold FROM grams WHERE NOT list_has_any([{TRIGRAM_COLUMNS}], {WESTERN})),
{estimation("text", "folded")}
SELECT {TRIGRAM_COLUMNS}, r, p FROM text_model"""

LOWER_ORDER_ESTIMATION = f"""{INPUTS},
grams AS (
    SELECT 1 AS gram_order, w1, '' AS w2, fold, occurrences FROM kept_rows
    UNION ALL SELECT 2, w1, w2, fold, occurrences FROM kept_rows),
{estimation("gram", "grams", keys="w1, w2", part="gram_order")}
SELECT part AS gram_order, w1, w2, r, p FROM gram_model"""

K_FOLD_ESTIMATION = f"""{INPUTS},
fifths AS (
    SELECT {TRIGRAM_COLUMNS}, occurrences, unnest(range(5)) AS held_out,
           ('0x' || left(md5(concat_ws(' ', 42, {TRIGRAM_COLUMNS}, year)), 8))::BIGINT % 5 AS fifth
    FROM kept_rows),
trials AS (
    SELECT sum(if(fifth = held_out, 0, occurrences))::BIGINT AS c,
           sum(if(fifth = held_out, occurrences, 0)) AS held
    FROM fifths GROUP BY {TRIGRAM_COLUMNS}, held_out)
SELECT c, count(*) AS n, sum(held)::BIGINT AS t, 5 * t / ((FROM corpus_size) * n) AS p
FROM trials WHERE c > 0 GROUP BY c"""

SPLIT_SEED_STABILITY = f"""{INPUTS},
splits AS (
    SELECT seed, {TRIGRAM_COLUMNS}, occurrences, {fold("seed")} AS fold
    FROM (SELECT *, unnest(range(42, 47)) AS seed FROM kept_rows)),
{estimation("split", "splits", part="seed")}
SELECT {TRIGRAM_COLUMNS}, r, min(p) AS p_min, avg(p) AS p_mean, max(p) AS p_max,
       (count(*) FILTER (p = 0))::INT AS n_zero
FROM split_model GROUP BY ALL"""

DECADE_MODELS = f"""{INPUTS},
{estimation("decade", "(FROM kept_rows WHERE year IS NOT NULL)", part=DECADE)}
SELECT part AS decade, {TRIGRAM_COLUMNS}, r, p FROM decade_model"""

TWO_CORPUS_ESTIMATION = f"""{INPUTS},
halves AS (
    SELECT {TRIGRAM_COLUMNS}, occurrences, 0 AS fold FROM kept_rows
    UNION ALL SELECT {TRIGRAM_COLUMNS}, occurrences, 1 FROM kept_lines),
{estimation("joint", "halves")}
SELECT {TRIGRAM_COLUMNS}, r0, r1, r, p FROM joint_model"""

SAMPLED_CLASS_PROBABILITY = f"""{INPUTS},
drawn AS (FROM kept_rows WHERE md5(concat_ws(' ', {TRIGRAM_COLUMNS})) LIKE '0%'),
{estimation("drawn", "drawn")}
SELECT r AS c, n0 + n1 AS n_sampled, t01 + t10 AS t_sampled,
       t_sampled / ((FROM corpus_size) * n_sampled) AS p
FROM drawn_classes"""

ESTIMATOR_COMPARISON = f"""{INPUTS}
SELECT a.r AS c, a.n0 + a.n1 AS n, (a.t01 + a.t10) / n AS deleted,
       a.t01 / nullif(a.n0, 0) AS heldout_01, a.t10 / nullif(a.n1, 0) AS heldout_10,
       (c + 1) * (b.n0 + b.n1) / n AS good_turing,
       (c + 1) * (FROM corpus_size) / 2 / ((FROM corpus_size) / 2 + pow({_N_WORDS}, 3)) AS add_one
FROM main_classes a LEFT JOIN main_classes b ON b.r = a.r + 1"""

UNSEEN_TRIGRAM_PROBABILITY = f"""{INPUTS}
SELECT *, t_unseen / nullif(n_total, 0) AS unseen_mass,
       unseen_mass / nullif(2 * pow(n_words, 3) - n_seen, 0) AS p_unseen
FROM (SELECT coalesce(sum(r), 0)::BIGINT AS n_total, {_N_WORDS} AS n_words,
             (SELECT count(*) FROM main_pairs) AS n_seen,
             coalesce(sum(r) FILTER (r IN (r0, r1)), 0)::BIGINT AS t_unseen
      FROM model)"""
