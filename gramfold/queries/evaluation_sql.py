"""DuckDB reference queries for the ``evaluation`` jobs."""

from gramfold.queries.inputs_sql import INPUTS, NO_STOP_WORD, TRIGRAM_COLUMNS

HELDOUT_COVERAGE = f"""{INPUTS}
SELECT CASE WHEN NOT ({NO_STOP_WORD}) THEN 'stop_word' WHEN p > 0 THEN 'scored'
            WHEN p = 0 THEN 'zero' WHEN known THEN 'unseen_word'
            ELSE 'unseen_context' END AS outcome,
       count(*) AS n_positions, count(DISTINCT ({TRIGRAM_COLUMNS})) AS n_trigrams,
       count(*) / (SELECT count(*) FROM positions) AS share
FROM positions
LEFT JOIN model USING ({TRIGRAM_COLUMNS})
LEFT JOIN (SELECT DISTINCT w1, w2, true AS known FROM model) USING (w1, w2)
GROUP BY 1"""

SENTENCE_PERPLEXITY = f"""{INPUTS},
trigrams AS (SELECT {TRIGRAM_COLUMNS}, p / nullif(sum(p) OVER (PARTITION BY w1, w2), 0) AS a FROM model),
bigrams AS (
    SELECT w2, w3, sum(r) / sum(sum(r)) OVER (PARTITION BY w2) AS b FROM model GROUP BY w2, w3),
unigrams AS (SELECT w3, sum(r) AS n FROM model GROUP BY w3),
scored AS (
    SELECT sentence_id, 0.6 * coalesce(a, 0) + 0.3 * coalesce(b, 0) + 0.1 * ((1 + coalesce(n, 0))
               / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM unigrams)) AS p
    FROM (FROM positions WHERE {NO_STOP_WORD})
    LEFT JOIN trigrams USING ({TRIGRAM_COLUMNS})
    LEFT JOIN bigrams USING (w2, w3)
    LEFT JOIN unigrams USING (w3))
SELECT sentence_id, count(p) AS n_scored, exp(-avg(ln(p))) AS perplexity
FROM heldout_sentences LEFT JOIN scored USING (sentence_id) GROUP BY sentence_id"""

NEXT_WORD_ACCURACY = f"""{INPUTS},
ranks AS (
    SELECT {TRIGRAM_COLUMNS}, row_number() OVER (PARTITION BY w1, w2 ORDER BY p DESC, w3) AS by_p,
           row_number() OVER (PARTITION BY w1, w2 ORDER BY r DESC, w3) AS by_r
    FROM model),
tests AS (
    SELECT w3, known, unnest(['probability', 'count']) AS ranker, unnest([by_p, by_r]) AS rank
    FROM (FROM positions WHERE {NO_STOP_WORD})
    LEFT JOIN ranks USING ({TRIGRAM_COLUMNS})
    LEFT JOIN (SELECT DISTINCT w1, w2, true AS known FROM model) USING (w1, w2))
SELECT ranker, count(w3) AS n_tests, count(known) AS n_answered,
       count(*) FILTER (rank = 1) AS n_top1, count(*) FILTER (rank <= 3) AS n_top3,
       coalesce(sum(1 / rank), 0) / nullif(count(w3), 0) AS mrr
FROM (SELECT unnest(['probability', 'count']) AS ranker) LEFT JOIN tests USING (ranker)
GROUP BY ranker"""

CLASS_CALIBRATION = f"""{INPUTS},
tested AS (SELECT {TRIGRAM_COLUMNS}, sum(occurrences) AS n FROM kept_lines GROUP BY ALL)
SELECT coalesce(r, 0) AS r, count(p) AS n_trigrams, coalesce(sum(p), 0) AS predicted,
       coalesce(sum(n), 0)::BIGINT AS test_occurrences,
       coalesce(sum(n), 0) / (SELECT sum(n) FROM tested) AS observed
FROM model FULL JOIN tested USING ({TRIGRAM_COLUMNS}) GROUP BY 1"""
