"""Word usage counts for each of the 21 decades from 1800 to 2009."""

from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs

FIRST_YEAR, LAST_YEAR = 1800, 2009
N_DECADES = (LAST_YEAR + 1 - FIRST_YEAR) // 10


def decade_array_sql(template: str) -> str:
    """Build a SQL array by substituting each decade index for ``{d}`` in ``template``."""
    return f"array({', '.join(template.format(d=d) for d in range(N_DECADES))})"


def array_sum_sql(array_col: str, zero: str = "0D") -> str:
    """Build SQL that sums an array. The result has the type of ``zero``."""
    return f"aggregate({array_col}, {zero}, (so_far, next) -> so_far + next)"


def word_usage(ngrams: DataFrame, weight: str) -> DataFrame:
    """Return ``(word, usage)``: ``weight`` summed by decade, once per position of the word."""
    words = ngrams.filter(f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}").selectExpr(
        "stack(3, w1, w2, w3) AS word",
        f"(year - {FIRST_YEAR}) DIV 10 AS decade",
        f"{weight} AS n",
    )
    return words.groupBy("word").agg(
        *aliased_exprs(usage=decade_array_sql("sum(if(decade = {d}, n, 0))"))
    )


def decade_totals(usage: DataFrame) -> DataFrame:
    """Return one row with the per-decade ``usage`` summed over all words."""
    return usage.selectExpr(
        f"{decade_array_sql('coalesce(sum(usage[{d}]), 0)')} AS usage"
    )
