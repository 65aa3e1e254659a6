"""DuckDB reference queries for the ``usage`` jobs with exact results."""

from gramfold.queries.inputs_sql import DECADE, INPUTS, TRIGRAM_COLUMNS

CONTEXT_ENTROPY = f"""{INPUTS}
SELECT w1, w2, count(*) AS n_continuations, sum(r)::BIGINT AS occurrences, max(s) AS top_share,
       sum(s * log2(1 / s)) AS entropy_bits
FROM (SELECT *, r / sum(r) OVER (PARTITION BY w1, w2) AS s FROM main_counts) GROUP BY w1, w2"""

TRIGRAM_COLLOCATIONS = f"""{INPUTS}
SELECT {TRIGRAM_COLUMNS}, r,
       (sum(r) OVER (PARTITION BY w1))::DOUBLE * sum(r) OVER (PARTITION BY w2)
           * sum(r) OVER (PARTITION BY w3) / pow(sum(r) OVER (), 2) AS expected,
       r / expected AS lift
FROM main_counts QUALIFY r >= 5"""

TRIGRAM_YEAR_SERIES = f"""{INPUTS},
yearly AS (
    SELECT {TRIGRAM_COLUMNS}, year, sum(occurrences)::BIGINT AS occurrences
    FROM valid_rows WHERE year IS NOT NULL GROUP BY ALL)
SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY year) AS share,
       sum(occurrences) OVER (PARTITION BY {TRIGRAM_COLUMNS} ORDER BY year::BIGINT
                              RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
           / sum(occurrences) OVER (ORDER BY year::BIGINT
                                    RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed_share
FROM yearly"""

RISING_TRIGRAMS = f"""{INPUTS},
counted AS (
    SELECT {DECADE} AS decade, {TRIGRAM_COLUMNS}, sum(occurrences)::BIGINT AS n
    FROM kept_rows WHERE year IS NOT NULL GROUP BY ALL),
totals AS (SELECT decade, sum(n) AS total FROM counted GROUP BY decade),
candidates AS (
    SELECT decade, {TRIGRAM_COLUMNS}, n AS occurrences, coalesce(before, 0) AS previous,
           (occurrences + 1) / (previous + 1) * (total_before / total) AS growth
    FROM counted
    LEFT JOIN (SELECT decade + 10::BIGINT AS decade, {TRIGRAM_COLUMNS}, n AS before FROM counted)
        USING (decade, {TRIGRAM_COLUMNS})
    JOIN totals USING (decade)
    JOIN (SELECT decade + 10::BIGINT AS decade, total AS total_before FROM totals) USING (decade)
    WHERE n >= 10)
SELECT decade, (row_number() OVER (PARTITION BY decade ORDER BY growth DESC, {TRIGRAM_COLUMNS}))::INT AS rank,
       * EXCLUDE (decade)
FROM candidates QUALIFY rank <= 20"""

WORD_CENTRALITY = f"""{INPUTS},
edges AS MATERIALIZED (
    SELECT source, target, sum(r) / sum(sum(r)) OVER (PARTITION BY source) AS share
    FROM (SELECT unnest([w1, w2]) AS source, unnest([w2, w3]) AS target, r FROM main_counts)
    GROUP BY source, target),
words AS MATERIALIZED (
    SELECT word, count(*) OVER () AS n, word NOT IN (SELECT source FROM edges) AS dead_end
    FROM (SELECT DISTINCT unnest([source, target]) AS word FROM edges)),
scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM words
    UNION ALL
    SELECT step + 1, word, n, dead_end,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT target AS word, sum(score * share) AS inflow
               FROM scores JOIN edges ON source = scores.word GROUP BY target) USING (word)
    WHERE step < 20)
SELECT word, score FROM scores WHERE step = 20"""

APPROX_FREQUENT_CONTEXTS = f"""{INPUTS}
SELECT w1, w2, sum(r)::BIGINT AS estimate, (sum(sum(r)) OVER ())::BIGINT AS total
FROM all_counts GROUP BY w1, w2 QUALIFY 1000 * sum(r) >= total"""

COMPARE_CORPORA = f"""{INPUTS},
two AS (
    SELECT {TRIGRAM_COLUMNS}, sum(a)::BIGINT AS r_a, sum(b)::BIGINT AS r_b
    FROM (SELECT {TRIGRAM_COLUMNS}, occurrences AS a, 0 AS b FROM kept_rows
          UNION ALL SELECT {TRIGRAM_COLUMNS}, 0, occurrences FROM kept_lines) GROUP BY ALL),
sized AS (SELECT *, (sum(r_a) OVER ())::DOUBLE AS a, (sum(r_b) OVER ())::DOUBLE AS b FROM two)
SELECT {TRIGRAM_COLUMNS}, r_a, r_b,
       2 * (if(r_a > 0, r_a * ln(r_a / (a * (r_a + r_b) / (a + b))), 0)
          + if(r_b > 0, r_b * ln(r_b / (b * (r_a + r_b) / (a + b))), 0)) AS log_likelihood,
       if(r_a / a > r_b / b, 'a', 'b') AS commoner_in
FROM sized WHERE a > 0 AND b > 0 AND log_likelihood >= 15.13"""
