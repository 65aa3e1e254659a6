"""Diagnostics and smoothing for the zero probabilities and inversions of deleted estimation."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate
from gramfold.operators.counts import corpus_size, pooled_classes
from gramfold.operators.estimation import join_classes
from gramfold.scale.joins import lookup_join, with_group_aggregates
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM


def find_zero_probabilities(model: DataFrame) -> DataFrame:
    """Return zero-probability trigrams with the ``cause``: a missing class or no held-out mass."""
    cause = "if(has_class, 'no_heldout_mass', 'no_class') AS cause"
    return model.filter("p = 0").selectExpr(*TRIGRAM, "r", cause)


def repair_zeros(model: DataFrame) -> DataFrame:
    """Replace zero probabilities with relative frequencies, then renormalize to sum to 1."""
    totals = scalar_aggregate(
        model, "struct(sum(r) AS n, sum(p) + sum(if(p = 0, r, 0)) / sum(r) AS mass)"
    )
    p_repaired = "if(p > 0, p, r / totals.n)"
    return model.withColumn("totals", totals).selectExpr(
        *TRIGRAM,
        "r",
        f"{p_repaired} AS p_repaired",
        f"{p_repaired} / totals.mass AS p_normalized",
        "p = 0 AS fell_back",
    )


def compute_conditional_probabilities(model: DataFrame) -> DataFrame:
    """Compute P(w3 | w1, w2) as ``p_next``, falling back to counts for contexts with zero mass."""
    context_totals = (CONTEXT, {"context_p": "sum(p)", "context_r": "sum(r)"})
    return with_group_aggregates(model, model, context_totals).selectExpr(
        *TRIGRAM,
        "if(context_p > 0, p / context_p, r / context_r) AS p_next",
        "context_p = 0 AS from_counts",
    )


def build_kneser_ney_model(counts: DataFrame, discount: float = 0.75) -> DataFrame:
    """Compute interpolated Kneser-Ney probabilities (Chen and Goodman, 1998) from stored counts.

    The lower orders use continuation counts (distinct preceding words) instead of occurrences.
    """
    if not 0 < discount <= 1:
        raise ValueError(f"the discount must be above 0 and at most 1, not {discount}")
    d = f"{float(discount)}D"
    pairs = materialize_unless_small(
        counts.groupBy("w2", "w3").agg(*aliased_exprs(a="count(*)")), "pairs"
    )
    bigrams = (
        with_group_aggregates(
            pairs,
            pairs,
            (["w2"], {"a_sum": "sum(a)", "n_after": "count(*)"}),
            (["w3"], {"n_before": "count(*)"}),
        )
        .withColumn("p_unigram", col("n_before") / scalar_aggregate(pairs, "count(*)"))
        .selectExpr(
            "w2",
            "w3",
            f"(a - {d} + {d} * n_after * p_unigram) / a_sum AS p_bigram",
            "p_unigram",
        )
    )
    trigrams = with_group_aggregates(
        counts,
        counts,
        (CONTEXT, {"r_sum": "sum(r)", "backoff": f"{d} * count(*) / sum(r)"}),
    )
    return lookup_join(trigrams, bigrams, ["w2", "w3"], keys_from=counts).selectExpr(
        *TRIGRAM,
        f"(r - {d}) / r_sum + backoff * p_bigram AS p",
        "backoff",
        "p_bigram",
        "p_unigram",
    )


def fit_power_law(counts: DataFrame) -> DataFrame:
    """Fit ``ln(t / n) = intercept + slope * ln(c)`` to the count classes, weighted by class size.

    Returns one row ``(intercept, slope, n_total)``. The first two are null unless at least two
    classes have held-out mass.
    """
    points = (
        pooled_classes(counts)
        .filter("t > 0")
        .selectExpr("n", "ln(c) AS x", "ln(t / n) AS y")
    )
    means = scalar_aggregate(
        points, "struct(sum(n * x) / sum(n) AS x, sum(n * y) / sum(n) AS y)"
    )
    slope = "try_divide(sum(n * (x - centre.x) * (y - centre.y)), sum(n * pow(x - centre.x, 2)))"
    regression = points.withColumn("centre", means).selectExpr(
        f"if(count(*) > 1, {slope}, NULL) AS slope",
        "max(centre.x) AS x",
        "max(centre.y) AS y",
    )
    fit = regression.selectExpr("y - slope * x AS intercept", "slope")
    return fit.withColumn("n_total", corpus_size(counts))


def apply_power_law(counts: DataFrame, fit: DataFrame) -> DataFrame:
    """Compute each trigram's smoothed, positive probability ``p_fit`` from a fitted power law."""
    with_fit = counts.withColumn(
        "fit", scalar_aggregate(fit, "struct(intercept, slope, n_total)")
    )
    p_fit = "exp(fit.intercept + fit.slope * ln(r)) / fit.n_total AS p_fit"
    return with_fit.selectExpr(*TRIGRAM, "r", p_fit)


def fit_monotone(counts: DataFrame) -> DataFrame:
    """Fit held-out counts ``g``, non-decreasing in class ``c``, and return ``(c, n, t, g, p)``.

    Uses isotonic regression over the count classes, of which there are at most sqrt(2N).
    """
    classes = materialize(pooled_classes(counts), "classes")
    points = classes.selectExpr("*", "CAST(c AS DOUBLE) AS x", "t / n AS y")
    regression = IsotonicRegression(
        featuresCol="x", labelCol="y", weightCol="n", predictionCol="g"
    )
    fitted = regression.fit(points).transform(points).drop("x", "y")
    return fitted.withColumn("p", col("g") / scalar_aggregate(classes, "sum(c * n)"))


def apply_monotone(counts: DataFrame, fitted: DataFrame) -> DataFrame:
    """Look up each trigram's ``p_monotone`` from the largest fitted class at or below its count."""
    steps = fitted.groupBy("p").agg(*aliased_exprs(start="CAST(min(c) AS DOUBLE)"))
    # Collects one boundary per distinct fitted value to the driver, far fewer than one per class.
    boundaries = sorted(steps.select("start").toArrow()["start"].to_pylist())
    bucketizer = Bucketizer(
        splits=[-math.inf, 0.0, *boundaries, math.inf], outputCol="step"
    )
    step_lookup = bucketizer.setInputCol("start").transform(steps)
    binned = bucketizer.setInputCol("r").transform(counts)
    return join_classes(binned, step_lookup, ["step"]).selectExpr(
        *TRIGRAM, "r", "p AS p_monotone"
    )
