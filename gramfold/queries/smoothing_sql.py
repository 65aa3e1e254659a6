"""DuckDB reference queries for the ``smoothing`` jobs."""

from gramfold.queries.inputs_sql import INPUTS, TRIGRAM_COLUMNS

_POOLED = "pooled AS (SELECT r AS c, n0 + n1 AS n, t01 + t10 AS t FROM main_classes)"

ZERO_PROBABILITY_AUDIT = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, r, if(has_class, 'no_heldout_mass', 'no_class') AS cause FROM model WHERE p = 0"""

ZERO_PROBABILITY_FALLBACK = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, r, p_repaired, p_repaired / sum(p_repaired) OVER () AS p_normalized,
       p = 0 AS fell_back
FROM (SELECT *, if(p > 0, p, r / (FROM corpus_size)) AS p_repaired FROM model)"""

CONDITIONAL_MODEL = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, coalesce(p / nullif(sum(p) OVER context, 0), r / sum(r) OVER context) AS p_next,
       sum(p) OVER context = 0 AS from_counts
FROM model WINDOW context AS (PARTITION BY w1, w2)"""

KNESER_NEY_MODEL = f"""{INPUTS},
bigrams AS (
    SELECT w2, w3, count(*) OVER (PARTITION BY w3) / count(*) OVER () AS p_unigram,
           (a - 0.75 + 0.75 * count(*) OVER (PARTITION BY w2) * p_unigram)
               / sum(a) OVER (PARTITION BY w2) AS p_bigram
    FROM (SELECT w2, w3, count(DISTINCT w1) AS a FROM all_counts GROUP BY ALL)),
contexts AS (
    SELECT w1, w2, sum(r) AS total, 0.75 * count(*) / sum(r) AS backoff
    FROM all_counts GROUP BY ALL)
SELECT {TRIGRAM_COLUMNS}, (r - 0.75) / total + backoff * p_bigram AS p, backoff, p_bigram, p_unigram
FROM all_counts JOIN contexts USING (w1, w2) JOIN bigrams USING (w2, w3)"""

FIT_CLASS_CURVE = f"""{INPUTS}, {_POOLED},
points AS (SELECT ln(c) AS x, ln(t / n) AS y, unnest(range(n)) FROM pooled WHERE t > 0),
fit AS (
    SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points HAVING count(DISTINCT x) > 1)
SELECT {TRIGRAM_COLUMNS}, r,
       exp((SELECT intercept FROM fit)) * pow(r, (SELECT slope FROM fit))
           / (FROM corpus_size) AS p_fit
FROM model"""

# Closed-form isotonic regression (max-min formula): the fitted value for class c is the max over
# i <= c of the min over j >= c of the weighted mean of classes i through j.
MONOTONE_CLASS_PROBABILITY = f"""{INPUTS}, {_POOLED},
running AS (
    SELECT *, sum(n) OVER (ORDER BY c) AS all_n, sum(t) OVER (ORDER BY c) AS all_t FROM pooled),
spans AS (
    SELECT b.c, min((b.all_t - a.all_t + a.t) / (b.all_n - a.all_n + a.n))
                    OVER (PARTITION BY a.c ORDER BY b.c DESC) AS lowest
    FROM running a JOIN running b ON a.c <= b.c),
fitted AS (SELECT c, max(lowest) AS g FROM spans GROUP BY c)
SELECT {TRIGRAM_COLUMNS}, r, g / (FROM corpus_size) AS p_monotone FROM model ASOF JOIN fitted ON r >= c"""
