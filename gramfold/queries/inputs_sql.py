"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

TRIGRAM_COLUMNS = "w1, w2, w3"
VALID = "w1 IS NOT NULL AND w2 IS NOT NULL AND w3 IS NOT NULL AND occurrences > 0"
NO_STOP_WORD = (
    "w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop) AND w3 NOT IN (FROM stop)"
)
DECADE = "CAST(10 * floor(year / 10) AS INT)"

# In UTF-16, the characters from U+E000 to U+FFFF sort after those beyond U+FFFF.
_UTF16 = (
    "[unicode(c) + if(unicode(c) BETWEEN 57344 AND 65535, 1114112, 0)"
    " FOR c IN string_split({}, '')]"
)
FILE_ORDER = (
    f"{_UTF16.format('w1')}, {_UTF16.format('w2')}, p DESC, {_UTF16.format('w3')}"
)


def fold(seed: int | str = 42) -> str:
    return f"CAST(md5(concat_ws(' ', {seed}, w1, w2, w3, year)) >= '8' AS INT)"


def one_edit_apart(a: str, b: str) -> str:
    """Build a predicate for edit distance 1 in code points; DuckDB's built-in counts bytes."""
    return f"""abs(length({a}) - length({b})) <= 1 AND {a} != {b} AND list_bool_or([
        left({a}, i) = left({b}, i)
        AND substr({a}, i + 1 + (length({a}) >= length({b}))::INT)
          = substr({b}, i + 1 + (length({b}) >= length({a}))::INT)
        FOR i IN range(greatest(length({a}), length({b})))])"""


def estimation(
    prefix: str, source: str, keys: str = TRIGRAM_COLUMNS, part: str = "0"
) -> str:
    """Build the ``{prefix}_counts``, ``_pairs``, ``_classes`` and ``_model`` CTEs, per ``part``."""
    return f"""
{prefix}_counts AS (
    SELECT {part} AS part, {keys}, sum(occurrences * (1 - fold))::BIGINT AS r0,
           sum(occurrences * fold)::BIGINT AS r1, sum(occurrences)::BIGINT AS r
    FROM {source} GROUP BY ALL),
{prefix}_pairs AS (
    SELECT part, 0 AS fold, r0 AS r, r1 AS r_other FROM {prefix}_counts WHERE r0 > 0
    UNION ALL SELECT part, 1, r1, r0 FROM {prefix}_counts WHERE r1 > 0),
{prefix}_classes AS (
    SELECT part, r, sum(1 - fold)::BIGINT AS n0, sum(fold)::BIGINT AS n1,
           sum(r_other * (1 - fold))::BIGINT AS t01, sum(r_other * fold)::BIGINT AS t10,
           sum(r_other)::DOUBLE / (any_value(size)::DOUBLE * count(*)) AS p
    FROM {prefix}_pairs
    JOIN (SELECT part, sum(r) AS size FROM {prefix}_counts GROUP BY part) USING (part)
    GROUP BY part, r),
{prefix}_model AS (
    SELECT c.*, coalesce(p, 0) AS p, p IS NOT NULL AS has_class
    FROM {prefix}_counts c LEFT JOIN {prefix}_classes USING (part, r))"""


def _split(source: str) -> str:
    return rf"""(
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields,
           string_split(rtrim(fields[1], ' '), ' ') AS words,
           words[1] AS w1, words[2] AS w2, words[3] AS w3, regexp_matches(line, '[\r\n]') AS broken
    FROM {source})"""


def _parse_integer_sql(field_index: int, sql_type: str) -> str:
    field = f"fields[{field_index}]"
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS {sql_type}), NULL)"


def parsed(source: str) -> str:
    return f"""(
    SELECT * EXCLUDE (fields, words, broken), {_parse_integer_sql(2, "INT")} AS year,
           {_parse_integer_sql(3, "BIGINT")} AS occurrences, {_parse_integer_sql(4, "BIGINT")} AS pages,
           {_parse_integer_sql(5, "BIGINT")} AS books,
           CASE WHEN broken THEN 'line_break' WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN len(words) < 3 THEN 'too_few_words' WHEN occurrences IS NULL THEN 'bad_count'
                WHEN occurrences <= 0 THEN 'non_positive_count' END AS reason
    FROM {_split(source)})"""


INPUTS = rf"""WITH RECURSIVE
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
valid_rows AS (FROM ngram_rows WHERE {VALID}),
kept_rows AS (SELECT *, {fold()} AS fold FROM valid_rows WHERE {NO_STOP_WORD}),
all_counts AS (SELECT {TRIGRAM_COLUMNS}, sum(occurrences)::BIGINT AS r FROM valid_rows GROUP BY ALL),
{estimation("main", "kept_rows")},
model AS (SELECT * EXCLUDE (part) FROM main_model),
corpus_size AS (SELECT sum(occurrences)::DOUBLE FROM kept_rows),
parsed_lines AS {parsed("ngram_lines")},
valid_lines AS (SELECT * EXCLUDE (line, reason) FROM parsed_lines WHERE reason IS NULL),
kept_lines AS (SELECT *, {fold()} AS fold FROM valid_lines WHERE {NO_STOP_WORD}),
count_records AS (
    FROM (SELECT string_split_regex(line, '[ \t]') AS piece, piece[2] AS tag,
                 try_cast(piece[1] AS BIGINT) AS r
          FROM count_lines
          WHERE regexp_full_match(
              line, '[0-9]{{1,18}} (A\t[01] [0-9]{{1,18}}|B\t[^ \t\r\n]*( [^ \t\r\n]*){{2}})'))
    WHERE r > 0),
a_records AS (
    SELECT r, piece[3] AS fold, try_cast(piece[4] AS BIGINT) AS r_other
    FROM count_records WHERE tag = 'A'),
b_records AS (
    SELECT piece[3] AS w1, piece[4] AS w2, piece[5] AS w3, r FROM count_records WHERE tag = 'B'),
published_lines AS (
    SELECT {TRIGRAM_COLUMNS}, try_cast(fields[2] AS DOUBLE) AS p FROM {_split("model_lines")}
    WHERE NOT broken AND len(words) >= 3 AND p <= 1
      AND regexp_full_match(fields[2], '[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?')),
published AS (SELECT {TRIGRAM_COLUMNS}, max(p) AS p, count(*) AS n_lines FROM published_lines GROUP BY ALL),
positions AS (
    SELECT sentence_id, unnest(range(3, len(t) + 1))::INT AS position,
           unnest(t[1:len(t) - 2]) AS w1, unnest(t[2:len(t) - 1]) AS w2, unnest(t[3:]) AS w3
    FROM (SELECT sentence_id, regexp_extract_all(text, '[^ \t\r\n]+') AS t FROM heldout_sentences)
    WHERE len(t) >= 3),
requests AS (SELECT DISTINCT * FROM prefix_requests),
deliveries AS (SELECT DISTINCT * FROM ngram_deliveries),
grown_rows AS (
    SELECT {TRIGRAM_COLUMNS}, occurrences, fold, 0 AS added FROM kept_rows
    UNION ALL
    SELECT {TRIGRAM_COLUMNS}, occurrences, {fold()}, occurrences FROM deliveries
    WHERE {VALID} AND {NO_STOP_WORD})"""
