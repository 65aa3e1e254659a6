"""Deleted interpolation: fit the mixture weights of the n-gram orders on held-out text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gramfold.functions.aggregates import aliased_exprs, sums
from gramfold.operators.counts import count_text_trigrams
from gramfold.operators.evaluation import with_order_estimates
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.sources.tables import create_local_dataframe

_ORDERS = (3, 2, 1, 0)

# A bucket is the number of digits in a 64-bit context count, or 0 for an unseen context.
_N_BUCKETS = 20


def _double_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def _heldout_estimates(counts: DataFrame, sentences: DataFrame) -> DataFrame:
    """Count held-out positions, grouped by ``bucket`` and the estimates ``f3`` to ``f0``."""
    heldout = materialize_unless_small(count_text_trigrams(sentences), "tests")
    estimates = with_order_estimates(heldout, counts).selectExpr(
        "coalesce(length(CAST(in_context AS STRING)), 0) AS bucket",
        "n_positions",
        "f3",
        "f2",
        "r_word / greatest(corpus.size, 1) AS f1",
        "1 / (corpus.n_words + 1) AS f0",
    )
    return estimates.groupBy("bucket", *(f"f{o}" for o in _ORDERS)).agg(
        *sums("n_positions")
    )


def interpolation_weights(
    counts: DataFrame, sentences: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit the weights of the trigram, bigram, unigram and uniform estimates with EM.

    Estimates for frequent contexts are more reliable, so weights are fitted per ``bucket``, the
    number of digits in the context count. Each iteration runs one aggregation over the cached
    estimates and collects one row per bucket to the driver.
    """
    weights = [[1 / len(_ORDERS)] * _N_BUCKETS for _ in _ORDERS]
    mixture = " + ".join(f"part{order}" for order in _ORDERS)
    new_weights = (
        f"sum(n_positions * part{o} / ({mixture})) / sum(n_positions)" for o in _ORDERS
    )
    em_aggs = aliased_exprs(
        n_positions="sum(n_positions)", weights=f"array({', '.join(new_weights)})"
    )
    bucket = col("bucket")

    position_counts: dict[int, int] = {}
    estimates = materialize(
        _heldout_estimates(counts, sentences), "estimates"
    ).persist()
    try:
        for _ in range(iterations):
            terms = (
                f"f{order} * {_double_array_sql(bucket_weights)}[bucket] AS part{order}"
                for order, bucket_weights in zip(_ORDERS, weights)
            )
            for row in (
                estimates.selectExpr("*", *terms)
                .groupBy(bucket)
                .agg(*em_aggs)
                .collect()
            ):
                position_counts[row.bucket] = row.n_positions
                for bucket_weights, weight in zip(weights, row.weights):
                    bucket_weights[row.bucket] = weight
    finally:
        estimates.unpersist()

    buckets = sorted(position_counts)
    columns = [
        buckets,
        *([values[b] for b in buckets] for values in (position_counts, *weights)),
    ]
    schema = "bucket int, n_positions bigint, " + ", ".join(
        f"weight{o} double" for o in _ORDERS
    )
    return create_local_dataframe(counts.sparkSession, schema, columns)
