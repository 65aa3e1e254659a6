"""Raw n-gram records: ``w1 w2 w3 TAB year TAB occurrences TAB pages TAB books``."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.sources.fields import (
    HAS_LINE_BREAK,
    WORD_COLUMNS,
    accepted,
    with_column_evaluated_once,
    split_line,
)
from gramfold.sources.sequence_files import read_sequence_files
from gramfold.sources.text import read_lines

READERS = {"sequence": read_sequence_files, "text": read_lines}


def read_corpus_lines(
    spark: SparkSession, path: str, file_format: str = "sequence"
) -> DataFrame:
    """Read the raw lines of a corpus from SequenceFiles or plain text."""
    if file_format not in READERS:
        raise ValueError(
            f"file_format must be one of {sorted(READERS)}, not {file_format!r}"
        )
    return READERS[file_format](spark, path)


def _parse_integer_sql(field_index: int, sql_type: str) -> str:
    """Build SQL to parse a field as an integer, or null. A plain cast would accept whitespace."""
    field_sql = f"get(_fields, {field_index})"
    return rf"if({field_sql} RLIKE r'^[+-]?[0-9]+\z', try_cast({field_sql} AS {sql_type}), NULL)"


def parse_ngrams(lines: DataFrame) -> DataFrame:
    """Add the typed n-gram columns and a rejection ``reason`` (null if valid).

    Longer n-grams are truncated to three words. The count is the only required numeric field;
    missing or non-integer ``year``, ``pages`` and ``books`` values become null.
    """
    with_counts = with_column_evaluated_once(
        split_line(lines), "occurrences", _parse_integer_sql(2, "BIGINT")
    )
    return with_counts.selectExpr(
        *lines.columns,
        *WORD_COLUMNS,
        f"{_parse_integer_sql(1, 'INT')} AS year",
        "occurrences",
        f"{_parse_integer_sql(3, 'BIGINT')} AS pages",
        f"{_parse_integer_sql(4, 'BIGINT')} AS books",
        f"""CASE WHEN {HAS_LINE_BREAK} THEN 'line_break'
                 WHEN size(_fields) < 3 THEN 'too_few_fields'
                 WHEN size(_words) < 3 THEN 'too_few_words'
                 WHEN occurrences IS NULL THEN 'bad_count'
                 WHEN occurrences <= 0 THEN 'non_positive_count'
            END AS reason""",
    )


def fail_on_bad_count(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines unchanged, but fail the job on the first non-numeric count."""
    error_sql = "raise_error(concat('count is not a number in line: ', line))"
    return parsed.filter(f"if(reason <=> 'bad_count', {error_sql}, true)")


def drop_malformed(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid lines as n-gram rows. With ``strict``, an unparseable count is an error."""
    return accepted(fail_on_bad_count(parsed) if strict else parsed)
