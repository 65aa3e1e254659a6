"""Aggregations for trigram counts and frequency classes (counts of counts)."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate, sums
from gramfold.operators.corpus import extract_trigrams
from gramfold.scale.sizes import is_small
from gramfold.schemas import TRIGRAM

FOLD_SUM_EXPRS = {
    "r0": "sum(if(fold = 0, occurrences, 0))",
    "r1": "sum(if(fold = 1, occurrences, 0))",
    "r": "sum(if(fold = 0, occurrences, 0)) + sum(if(fold = 1, occurrences, 0))",
}
_CLASS_SIZE_EXPRS = {"n0": "count_if(fold = 0)", "n1": "count_if(fold = 1)"}
_CLASS_MASS_EXPRS = {
    "t01": "sum(if(fold = 0, r_other, 0))",
    "t10": "sum(if(fold = 1, r_other, 0))",
}


def total_counts(ngrams: DataFrame, keys: Sequence[str] = TRIGRAM) -> DataFrame:
    """Sum the occurrences per key as ``r``, ignoring folds."""
    return ngrams.groupBy(*keys).agg(*aliased_exprs(r="sum(occurrences)"))


def count_text_trigrams(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct trigram in the texts as ``n_positions``."""
    return (
        extract_trigrams(texts)
        .groupBy(*TRIGRAM)
        .agg(*aliased_exprs(n_positions="count(*)"))
    )


def fold_counts(fold_rows: DataFrame) -> DataFrame:
    """Sum occurrences across years, returning one row per trigram and fold in which it occurs."""
    return (
        fold_rows.groupBy(*TRIGRAM, "fold")
        .agg(*sums("occurrences"))
        .filter("occurrences > 0")
    )


def trigram_counts(fold_rows: DataFrame, keys: Sequence[str] = TRIGRAM) -> DataFrame:
    """Build the count table: occurrences in fold 0 (``r0``), fold 1 (``r1``) and both (``r``).

    This is the only shuffle of the corpus. With map-side aggregation, each task emits at most one
    row per trigram, regardless of the trigram's frequency.
    """
    return fold_rows.groupBy(*keys).agg(*aliased_exprs(**FOLD_SUM_EXPRS))


def combine_counts(pieces: DataFrame) -> DataFrame:
    """Combine partial counts by summing every non-key column per trigram."""
    return pieces.groupBy(*TRIGRAM).agg(
        *sums(*(c for c in pieces.columns if c not in TRIGRAM))
    )


def merge_counts(counts: DataFrame, *increments: DataFrame) -> DataFrame:
    """Sum count tables. If the increments are small, only the affected trigrams are shuffled."""
    if not increments:
        return counts
    increment = functools.reduce(DataFrame.unionByName, increments)
    if not is_small(increment):
        return combine_counts(counts.unionByName(increment))
    changed_keys = broadcast(increment.selectExpr(*TRIGRAM))
    updated = combine_counts(
        counts.join(changed_keys, TRIGRAM, "left_semi").unionByName(increment)
    )
    return counts.join(changed_keys, TRIGRAM, "left_anti").unionByName(updated)


def corpus_size(counts: DataFrame) -> Column:
    """Return N, the total number of occurrences in a count table, as a scalar."""
    return scalar_aggregate(counts, "sum(r)")


def vocabulary_size(counts: DataFrame) -> Column:
    """Return the number of distinct words across all positions, as a scalar."""
    return scalar_aggregate(
        counts.selectExpr("stack(3, w1, w2, w3) AS word").distinct(), "count(*)"
    )


def heldout_pairs(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per trigram and fold, with count ``r`` > 0 and held-out ``r_other``."""
    pairs = counts.selectExpr(
        *by, "stack(2, 0, r0, r1, 1, r1, r0) AS (fold, r, r_other)"
    )
    return pairs.filter("r > 0")


def count_of_counts(pairs: DataFrame) -> DataFrame:
    """Count the trigrams occurring exactly ``r`` times in fold 0 (``n0``) and fold 1 (``n1``)."""
    return pairs.groupBy("r").agg(*aliased_exprs(**_CLASS_SIZE_EXPRS))


def heldout_mass(pairs: DataFrame) -> DataFrame:
    """Sum the held-out occurrences per count ``r`` in each direction, as ``t01`` and ``t10``."""
    return pairs.groupBy("r").agg(*aliased_exprs(**_CLASS_MASS_EXPRS))


def frequency_classes(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``count_of_counts`` and ``heldout_mass`` in one pass.

    Distinct positive counts sum to at most N, so there are at most sqrt(2N) classes.
    """
    return pairs.groupBy(*by, "r").agg(
        *aliased_exprs(**_CLASS_SIZE_EXPRS, **_CLASS_MASS_EXPRS)
    )


def pooled_classes(counts: DataFrame) -> DataFrame:
    """Pool the classes of both folds into count ``c``, size ``n`` and held-out mass ``t``."""
    classes = (
        heldout_pairs(counts)
        .groupBy("r")
        .agg(*aliased_exprs(n="count(*)", t="sum(r_other)"))
    )
    return classes.withColumnRenamed("r", "c")
