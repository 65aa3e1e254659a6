"""Deleted estimation (Jelinek and Mercer, 1985).

The corpus is split into two folds. Trigrams that occur ``r`` times in one fold form a frequency
class, whose probability is estimated from their occurrences in the other fold::

    p(r) = (t01(r) + t10(r)) / (N * (n0(r) + n1(r)))

Classes are built from per-fold counts, but trigrams are joined to them on their count in the
whole corpus. The result is a joint probability that depends only on ``r``. It need not increase
with ``r`` or sum to 1, and it is 0 for a count that no trigram has in a single fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit

from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import (
    StopWords,
    assign_folds,
    drop_stopwords,
    valid_rows,
)
from gramfold.operators.counts import (
    corpus_size,
    frequency_classes,
    heldout_pairs,
    trigram_counts,
)
from gramfold.scale.joins import lookup_join
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import small_tasks, materialize_unless_small
from gramfold.schemas import TRIGRAM
from gramfold.session import overridden

# A class table is all numeric, so it barely grows when decoded, and broadcasting it avoids
# shuffling every trigram. It may exceed the usual broadcast threshold by this factor.
_CLASS_TABLE_ALLOWANCE = 10

# A count table built from raw text is larger than the text itself, so it is sorted and compressed.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def class_probability(classes: DataFrame, n_total: int | Column) -> DataFrame:
    """Add each class's probability ``p`` in a corpus of ``n_total`` occurrences."""
    if not isinstance(n_total, Column) and n_total <= 0:
        raise ValueError(f"the corpus size must be positive, not {n_total}")
    # Cast N to double first: N times a class size can overflow a 64-bit integer.
    denominator = lit(n_total).cast("double") * expr("n0 + n1")
    return classes.withColumn("p", expr("CAST(t01 + t10 AS DOUBLE)") / denominator)


def join_classes(
    df: DataFrame, classes: DataFrame, keys: Sequence[str] = ("r",)
) -> DataFrame:
    """Left-join a table with one row per frequency class.

    Most trigrams share the lowest few counts, so a plain shuffle on ``r`` would be heavily skewed.
    The class table is broadcast if its measured size allows; otherwise the join is salted.
    """
    lookup = materialize_unless_small(classes, "classes")
    return lookup_join(df, lookup, keys, allowance=_CLASS_TABLE_ALLOWANCE)


def attach_probability(
    counts: DataFrame, classes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join the class probability ``p`` on ``r``. Unmatched rows get 0 and ``has_class`` false."""
    joined = join_classes(counts, classes.selectExpr(*by, "r", "p"), [*by, "r"])
    return joined.selectExpr(
        *counts.columns, "coalesce(p, 0D) AS p", "p IS NOT NULL AS has_class"
    )


def estimate_classes(counts: DataFrame, n_total: int | None = None) -> DataFrame:
    """Compute the classes ``(r, n0, n1, t01, t10, p)`` of a materialized count table.

    ``n_total`` defaults to the sum of the counts.
    """
    total = corpus_size(counts) if n_total is None else n_total
    return class_probability(frequency_classes(heldout_pairs(counts)), total)


def estimate(counts: DataFrame, n_total: int | None = None) -> DataFrame:
    """Add ``p`` and ``has_class`` to a materialized count table."""
    return attach_probability(counts, estimate_classes(counts, n_total))


def estimate_by_group(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``estimate``, with separate classes and a separate N for each value of ``by``."""
    classes = frequency_classes(heldout_pairs(counts, by), by)
    # The window runs over a model's classes, not its trigrams: at most sqrt(2N) rows.
    group_total = expr("sum(r * (n0 + n1))").over(Window.partitionBy(*by))
    return attach_probability(counts, class_probability(classes, group_total), by)


def count_corpus(
    ngrams: DataFrame, stop_words: StopWords, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Filter n-gram rows, assign folds and count. An existing ``fold`` column is reused."""
    filtered = drop_stopwords(valid_rows(ngrams), stop_words)
    return trigram_counts(
        filtered if "fold" in filtered.columns else assign_folds(filtered, seed)
    )


def deleted_estimation(
    ngrams: DataFrame,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    n_total: int | None = None,
) -> DataFrame:
    """Build the model ``(w1, w2, w3, r, p, has_class)`` in one pass over n-gram rows."""
    counts = count_corpus(ngrams, stop_words, seed).sortWithinPartitions(*TRIGRAM)
    with small_tasks(ngrams), overridden(ngrams.sparkSession, _ZSTD_PARQUET_CONF):
        counts = materialize(counts, "counts")
    return estimate(counts, n_total).selectExpr(*TRIGRAM, "r", "p", "has_class")


def sort_model(model: DataFrame, then_by: Sequence[str] = ()) -> DataFrame:
    """Sort in published file order: by context, then descending probability, then last word.

    Words compare by UTF-16 code unit, so that JVM programs can search the files. The sort is
    range-partitioned on the full key, which spreads a hot context across many tasks.
    """

    def transcode_words(df: DataFrame, sql_function: str) -> DataFrame:
        return df.withColumns(
            {w: expr(f"{sql_function}({w}, 'UTF-16BE')") for w in TRIGRAM}
        )

    ordered = transcode_words(model, "encode").orderBy(
        "w1", "w2", desc("p"), "w3", *then_by
    )
    return transcode_words(ordered, "decode")
