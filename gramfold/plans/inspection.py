"""Reports on a saved model. They require neither the corpus nor a stop-word list.

A saved model is a Parquet table of ``(w1, w2, w3, r, p, has_class)``, as returned by
``deleted_estimation``. Each report writes and returns a new table without modifying the model.
"""

from pyspark.sql import DataFrame, SparkSession

from gramfold.functions.aggregates import aliased_exprs
from gramfold.operators import prediction, smoothing, spelling
from gramfold.schemas import TRIGRAM
from gramfold.sources.filesystem import join, require_absent
from gramfold.sources.tables import save_table


def _read(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    table = spark.read.parquet(str(path))
    if missing := [
        column for column in required_columns if column not in table.columns
    ]:
        raise ValueError(
            f"this report needs the columns {', '.join(missing)} in {path}"
        )
    return table


def top_next_words(
    spark: SparkSession, model: str, output: str, k: int = 3
) -> DataFrame:
    """Report the ``k`` most probable next words for each context in a saved model."""
    require_absent(spark, output)
    top_words = prediction.top_next_words(
        _read(spark, model, *TRIGRAM, "p").drop("has_class"), k
    )
    other_columns = top_words.drop("w1", "w2", "rank").columns
    return save_table(top_words.select("w1", "w2", "rank", *other_columns), output)


def lookup_continuations(
    spark: SparkSession, model: str, prefixes: str, output: str
) -> DataFrame:
    """Report the rows of a saved model that match any of the ``(w1, w2)`` prefixes."""
    require_absent(spark, output)
    model_df = _read(spark, model, *TRIGRAM).drop("has_class")
    prefixes_df = _read(spark, prefixes, "w1", "w2")
    return save_table(prediction.lookup_continuations(model_df, prefixes_df), output)


def compare_variants(
    spark: SparkSession, model: str, pairs: str, output: str
) -> DataFrame:
    """Compare the probabilities that a saved model assigns to pairs of trigrams."""
    require_absent(spark, output)
    model_df = _read(spark, model, *TRIGRAM, "r", "p")
    pairs_df = _read(
        spark,
        pairs,
        "pair_id",
        *spelling.SIDE_COLUMNS["a"],
        *spelling.SIDE_COLUMNS["b"],
    )
    return save_table(spelling.compare_variants(model_df, pairs_df), output)


def zero_probability_audit(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Report the zero-probability trigrams in a saved model, with the cause of each."""
    require_absent(spark, output)
    model_df = _read(spark, model, *TRIGRAM, "r", "p", "has_class")
    return save_table(smoothing.find_zero_probabilities(model_df), output)


def inspect_model(
    spark: SparkSession, model: str, prefixes: str, pairs: str, output: str
) -> DataFrame:
    """Write all four reports on a saved model, each to a subdirectory named after the report.

    Returns one summary row per trigram: ``rank`` (if in the top three for its context),
    ``requested`` (whether it matches a prefix), ``zero_cause``, ``n_pairs`` (pairs containing it)
    and ``n_outscored`` (those pairs in which a less frequent trigram has a higher probability).
    """
    require_absent(spark, output)
    top_words = top_next_words(spark, model, join(output, "top_next_words"))
    matches = lookup_continuations(
        spark, model, prefixes, join(output, "lookup_continuations")
    )
    comparisons = compare_variants(
        spark, model, pairs, join(output, "compare_variants")
    )
    zero_probs = zero_probability_audit(
        spark, model, join(output, "zero_probability_audit")
    )
    summary = _read(spark, model).select(*TRIGRAM, "r", "p")
    for report in (
        top_words.select(*TRIGRAM, "rank"),
        matches.selectExpr(*TRIGRAM, "true AS requested"),
        zero_probs.selectExpr(*TRIGRAM, "cause AS zero_cause"),
        _pair_counts(_read(spark, pairs), comparisons),
    ):
        summary = summary.join(report, TRIGRAM, "left")
    return summary.fillna({"requested": False, "n_pairs": 0, "n_outscored": 0})


def _pair_counts(pairs: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and ``n_outscored`` per trigram. A self-pair counts once."""
    a_cols, b_cols = (", ".join(spelling.SIDE_COLUMNS[side]) for side in "ab")
    unpivot_sql = f"""stack(2, {a_cols}, r_b < r_a AND p_b > p_a, true,
                         {b_cols}, r_a < r_b AND p_a > p_b, array({a_cols}) != array({b_cols}))
                AS (w1, w2, w3, outscored, counted)"""
    return (
        pairs.join(comparisons, "pair_id")
        .selectExpr(unpivot_sql)
        .filter("counted")
        .groupBy(*TRIGRAM)
        .agg(*aliased_exprs(n_pairs="count(*)", n_outscored="count_if(outscored)"))
    )
