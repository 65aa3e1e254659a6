"""DuckDB SQL equivalents of the jobs in ``corpus``."""

from gramfold.queries.inputs_sql import INPUTS, TRIGRAM_COLUMNS, estimation

PARSE_NGRAMS = f"{INPUTS} FROM parsed_lines"

DROP_MALFORMED = f"{INPUTS} FROM valid_lines"

DROP_STOPWORDS = """
FROM ngram_rows
WHERE NOT EXISTS (FROM stop_words WHERE word = w1) AND NOT EXISTS (FROM stop_words WHERE word = w2)
  AND NOT EXISTS (FROM stop_words WHERE word = w3)"""

ASSIGN_FOLDS = (
    f"{INPUTS} SELECT {TRIGRAM_COLUMNS}, year, occurrences, fold FROM kept_rows"
)

CORPUS_TOTAL = f"""{INPUTS}
SELECT a AS n_unfiltered, a - b AS n_stopped, b AS n_total
FROM (SELECT (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM valid_lines) AS a,
             (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM kept_lines) AS b)"""

STAGE_ROW_COUNTS = f"""{INPUTS}, {estimation("raw", "kept_lines")}
SELECT 'input' AS stage, count(*) AS n_rows FROM ngram_lines
UNION ALL SELECT 'valid', count(*) FROM valid_lines
UNION ALL SELECT 'kept', count(*) FROM kept_lines
UNION ALL SELECT 'trigrams', count(*) FROM raw_counts
UNION ALL SELECT 'pairs', count(*) FROM raw_pairs
UNION ALL SELECT 'count_records', count(*) + (SELECT count(*) FROM raw_counts) FROM raw_pairs
UNION ALL SELECT 'classes', count(*) FROM raw_classes"""

CORPUS_QUALITY_REPORT = f"""
SELECT check_name, n_rows, n_rows / nullif(total, 0) AS share
FROM (
    UNPIVOT (
        SELECT count(*) AS total,
               count(*) FILTER (w1 IS NULL OR w2 IS NULL OR w3 IS NULL) AS null_word,
               count(*) FILTER (w1 = '' OR w2 = '' OR w3 = '') AS empty_word,
               count(*) FILTER (year IS NULL) AS null_year,
               count(*) FILTER (year < 1500 OR year > 2009) AS year_out_of_range,
               count(*) FILTER (coalesce(occurrences, 0) <= 0) AS bad_count,
               count(*) FILTER (pages > occurrences) AS pages_over_occurrences,
               count(*) FILTER (books > pages) AS books_over_pages,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {TRIGRAM_COLUMNS}, year FROM ngram_rows))
                   AS repeated_key
        FROM ngram_rows)
    ON COLUMNS(* EXCLUDE (total)) INTO NAME check_name VALUE n_rows)"""

COUNT_RECORDS_AUDIT = f"""{INPUTS},
forward AS (SELECT r, r_other FROM a_records WHERE fold = '0' AND r_other > 0),
backward AS (SELECT r_other, r FROM a_records WHERE fold = '1' AND r_other > 0)
SELECT *, a_mass = b_mass AND n_invalid = 0 AND n_repeated = 0 AND n_unmirrored = 0 AS consistent
FROM (SELECT
    (SELECT count(*) FROM a_records) AS n_a,
    (SELECT count(*) FROM b_records) AS n_b,
    (SELECT count(*) FROM count_lines) - (SELECT count(*) FROM count_records) AS n_invalid,
    (SELECT coalesce(sum(r), 0)::BIGINT FROM a_records) AS a_mass,
    (SELECT coalesce(sum(r), 0)::BIGINT FROM b_records) AS b_mass,
    (SELECT count(*) - count(DISTINCT ({TRIGRAM_COLUMNS})) FROM b_records) AS n_repeated,
    (SELECT count(*) FROM (FROM forward EXCEPT ALL FROM backward))
        + (SELECT count(*) FROM (FROM backward EXCEPT ALL FROM forward)) AS n_unmirrored)"""

STOP_WORD_IMPACT = f"""{INPUTS},
hits AS (
    SELECT unnest(listed) AS word, occurrences AS n, len(listed) = 1 AS alone
    FROM (SELECT *, list_intersect([{TRIGRAM_COLUMNS}], (SELECT list(word) FROM stop)) AS listed
          FROM valid_rows))
SELECT word, count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS occurrences,
       count(n) FILTER (alone) AS n_rows_alone,
       coalesce(sum(n) FILTER (alone), 0)::BIGINT AS occurrences_alone
FROM stop LEFT JOIN hits USING (word) GROUP BY word"""

STOP_WORD_CANDIDATES = f"""{INPUTS},
words AS (
    SELECT word, sum(r)::BIGINT AS weight, count(DISTINCT ({TRIGRAM_COLUMNS})) AS n_trigrams
    FROM (SELECT *, unnest([{TRIGRAM_COLUMNS}]) AS word FROM all_counts) GROUP BY word)
SELECT word, (row_number() OVER (ORDER BY weight DESC, word))::INT AS rank, weight,
       weight / sum(weight) OVER () AS share, n_trigrams, word IN (FROM stop) AS listed
FROM words QUALIFY rank <= 150"""

BOOK_CONCENTRATION_AUDIT = f"""{INPUTS},
judged AS (SELECT *, books > 0 AND occurrences >= 20 * books::HUGEINT AS dense FROM kept_rows)
SELECT {TRIGRAM_COLUMNS}, sum(occurrences)::BIGINT AS r,
       (sum(occurrences) FILTER (dense))::BIGINT AS r_concentrated,
       max(occurrences / books) FILTER (dense) AS peak_per_book,
       r / sum(r) OVER (PARTITION BY w1, w2) AS context_share
FROM judged GROUP BY {TRIGRAM_COLUMNS} QUALIFY r_concentrated > r / 2"""
