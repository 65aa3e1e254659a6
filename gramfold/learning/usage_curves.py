"""Cluster words by their usage trend over time, such as declining, rising or short-lived."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs
from gramfold.functions.draws import DEFAULT_SEED
from gramfold.learning.convergence import warn_at_limit
from gramfold.learning.decades import (
    array_sum_sql,
    decade_totals,
    decade_array_sql,
    word_usage,
)
from gramfold.scale.scratch import materialize


def usage_curves(ngrams: DataFrame, min_weight: int = 100) -> DataFrame:
    """Return ``(word, weight, curve)``: relative frequency by decade, normalized to sum to 1."""
    usage = materialize(word_usage(ngrams, weight="occurrences"), "usage")
    return (
        usage.selectExpr("*", f"{array_sum_sql('usage', zero='0L')} AS weight")
        .filter(f"weight >= {max(int(min_weight), 1)}")
        .withColumn("totals", decade_totals(usage).scalar())
        .selectExpr(
            "*",
            "zip_with(usage, totals, (n, total) -> n / greatest(total, 1)) AS shares",
        )
        .selectExpr("*", f"{array_sum_sql('shares')} AS area")
        .selectExpr(
            "word", "weight", f"{decade_array_sql('shares[{d}] / area')} AS curve"
        )
    )


def cluster_curves(
    curves: DataFrame, k: int = 8, seed: int = DEFAULT_SEED, max_iter: int = 300
) -> DataFrame:
    """Add each curve's k-means ``cluster``. Converges when no centroid moves more than 0.001."""
    points = materialize(curves, "curves").withColumn(
        "features", array_to_vector("curve")
    )
    if points.isEmpty():
        return curves.selectExpr("*", "0 AS cluster")
    kmeans = KMeans(k=k, seed=seed, predictionCol="cluster", maxIter=max_iter, tol=1e-3)
    model = kmeans.fit(points)
    warn_at_limit("k-means", model.summary.numIter, max_iter)
    return model.transform(points).drop("features")


def mean_curves(clustered: DataFrame) -> DataFrame:
    """Return ``(cluster, n_words, curve)`` with the mean curve of each cluster."""
    return clustered.groupBy("cluster").agg(
        *aliased_exprs(n_words="count(*)", curve=decade_array_sql("avg(curve[{d}])"))
    )
