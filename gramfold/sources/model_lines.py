"""Model lines: ``w1 w2 w3 TAB p``, with p formatted like ``2.5E-7``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gramfold.functions.aggregates import aliased_exprs
from gramfold.functions.text import contains_separator
from gramfold.schemas import TRIGRAM
from gramfold.sources.fields import (
    HAS_LINE_BREAK,
    WORD_COLUMNS,
    with_column_evaluated_once,
    split_line,
)
from gramfold.sources.text import read_numbered_lines

_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?\z"


def model_line(probability_col: str = "p") -> Column:
    """Format a trigram as a model line, with just enough digits for the double to round-trip."""
    return expr(
        rf"concat(w1, ' ', w2, ' ', w3, '\t', CAST({probability_col} AS STRING)) AS line"
    )


def is_line_serializable() -> Column:
    """Check if the trigram's words round-trip through any reader of the line format."""
    return expr("w3 != ''") & ~contains_separator(*TRIGRAM)


def parse_model_lines(
    lines: DataFrame, allow_empty_last_word: bool = False
) -> DataFrame:
    """Add the words, ``p``, its raw text ``p_text`` and a rejection ``reason`` (null if valid).

    Words after the third are ignored, because legacy model files have an unused fourth word.
    A space before the tab is normally ignored. For lines known to come from ``model_line``,
    ``allow_empty_last_word`` parses it as an empty third word instead.
    """
    tokenized = split_line(lines, keep_trailing_words=allow_empty_last_word)
    field_sql = "get(_fields, 1)"
    probability_sql = f"if({field_sql} RLIKE r'{_NUMBER_PATTERN}', try_cast({field_sql} AS DOUBLE), NULL)"
    return with_column_evaluated_once(tokenized, "p", probability_sql).selectExpr(
        *lines.columns,
        *WORD_COLUMNS,
        "p",
        f"{field_sql} AS p_text",
        f"""CASE WHEN {HAS_LINE_BREAK} THEN 'line_break'
                 WHEN size(_fields) < 2 THEN 'too_few_fields'
                 WHEN size(_words) < 3 THEN 'too_few_words'
                 WHEN p IS NULL OR p > 1 THEN 'bad_probability'
            END AS reason""",
    )


def model_from_lines(df: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by trigram, returning the maximum ``p`` and the line count."""
    return df.groupBy(*TRIGRAM).agg(*aliased_exprs(p="max(p)", n_lines="count(*)"))


def read_ordered_model(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported model with line numbers as ``(line_no, file_name, w1, w2, w3, p)``."""
    parsed = parse_model_lines(
        read_numbered_lines(spark, folder), allow_empty_last_word=True
    )
    return parsed.selectExpr("line_no", "file_name", *TRIGRAM, "p")
