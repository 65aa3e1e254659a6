"""Field splitting shared by the n-gram and model line parsers.

Lines are split on tabs, and the first field on single spaces. Only trailing empty tokens are
dropped, values are not trimmed and quotes are literal, so a CSV reader cannot be used.
"""

from pyspark.sql import DataFrame

WORD_COLUMNS = ["get(_words, 0) AS w1", "get(_words, 1) AS w2", "get(_words, 2) AS w3"]
HAS_LINE_BREAK = r"(contains(line, '\n') OR contains(line, '\r'))"


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not recompute it.

    The optimizer inlines a plain alias into every filter that uses it, but does not inline the
    output of a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def split_line(lines: DataFrame, keep_trailing_words: bool = False) -> DataFrame:
    """Split each line into the array columns ``_words`` and ``_fields``.

    ``_words`` is computed first, so a downstream filter on it runs before the fields are split.
    """
    ngram = r"substring_index(line, '\t', 1)"
    ngram = ngram if keep_trailing_words else f"rtrim({ngram})"
    with_words = with_column_evaluated_once(lines, "_words", f"split({ngram}, ' ')")
    return with_column_evaluated_once(
        with_words, "_fields", r"split(trim(TRAILING '\t' FROM line), '\t')"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the successfully parsed lines."""
    return parsed.filter("reason IS NULL").drop("line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reason and, if present, ``line_id``."""
    output_cols = [
        column for column in ("line_id", "line", "reason") if column in parsed.columns
    ]
    return parsed.filter("reason IS NOT NULL").selectExpr(*output_cols)
