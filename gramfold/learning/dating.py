"""Predict a sentence's publication year using naive Bayes over decades."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, explode

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate
from gramfold.functions.text import tokens
from gramfold.learning.decades import (
    FIRST_YEAR,
    LAST_YEAR,
    array_sum_sql,
    decade_totals,
    decade_array_sql,
    word_usage,
)
from gramfold.scale.joins import lookup_join
from gramfold.scale.scratch import materialize
from gramfold.sources.filesystem import join
from gramfold.sources.tables import save_table

# Smoothing weight for the counts of each adjacent decade, since usage changes gradually.
_NEIGHBOUR_WEIGHT = 0.25
# Pseudocount per word, distributed according to the prior, to limit the influence of rare words.
_PRIOR_ROWS = 3
# The words of a sentence are not independent, so their evidence is scaled down.
_DAMPING = 0.6
# Evidence is stored as fixed-point integers so that sums do not depend on aggregation order.
_UNITS_PER_NAT = 10_000


class Dater(NamedTuple):
    """A trained model: the ``prior`` over decades and per-word ``evidence`` (scaled log lift)."""

    prior: DataFrame
    evidence: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Dater":
        return cls(*(spark.read.parquet(join(model_dir, name)) for name in cls._fields))


def _smooth_usage(usage: DataFrame) -> DataFrame:
    """Add ``n``, the usage smoothed over adjacent decades, and its sum, ``total``."""
    adjacent = "coalesce(get(usage, d - 1), 0) + coalesce(get(usage, d + 1), 0)"
    smoothed = (
        f"transform(usage, (own, d) -> own + {_NEIGHBOUR_WEIGHT}D * ({adjacent})) AS n"
    )
    return usage.selectExpr("*", smoothed).selectExpr(
        "*", f"{array_sum_sql('n')} AS total"
    )


def train(ngrams: DataFrame, model_dir: str) -> Dater:
    """Train on dated n-gram rows and save the model to ``model_dir``.

    Counts rows instead of occurrences so that one book repeating a phrase cannot skew its date.
    """
    usage = materialize(word_usage(ngrams, weight="1L"), "usage")
    prior_sql = "transform(n, own -> (own + 1) / (total + size(n))) AS shares"
    prior = save_table(
        _smooth_usage(decade_totals(usage)).selectExpr(prior_sql),
        join(model_dir, "prior"),
    )

    log_lift = f"ln((own / share + {_PRIOR_ROWS}) / (total + {_PRIOR_ROWS}))"
    scaled_log_lift = f"CAST({_DAMPING * _UNITS_PER_NAT}D * {log_lift} AS INT)"
    evidence = (
        _smooth_usage(usage)
        .withColumn("prior", prior.scalar())
        .selectExpr(
            "word", f"zip_with(n, prior, (own, share) -> {scaled_log_lift}) AS evidence"
        )
    )
    return Dater(prior, save_table(evidence, join(model_dir, "evidence")))


def predict(model: Dater, sentences: DataFrame) -> DataFrame:
    """Return ``(sentence_id, n_tokens, predicted_year)`` for sentences with at least one token.

    The prediction is the posterior median, which minimizes the expected absolute error.
    """
    words = sentences.select("sentence_id", explode(tokens()).alias("word"))
    evidence_sums = decade_array_sql("coalesce(sum(evidence[{d}]), 0)")
    mass = f"zip_with(units, prior, (u, share) -> share * exp((u - peak) / {_UNITS_PER_NAT}))"
    posterior = (
        lookup_join(words, model.evidence, ["word"])
        .groupBy("sentence_id")
        .agg(*aliased_exprs(n_tokens="CAST(count(*) AS INT)", units=evidence_sums))
        .withColumns({"prior": model.prior.scalar(), "peak": array_max("units")})
        .selectExpr("sentence_id", "n_tokens", f"{mass} AS mass")
    )
    # Accumulate decades up to half of the posterior mass, interpolating within the last one.
    decades_to_median = f"""aggregate(
        mass,
        struct({array_sum_sql("mass")} / 2 AS missing, 0D AS decades),
        (walk, m) -> struct(
            walk.missing - m AS missing,
            walk.decades
                + if(walk.missing > 0, walk.missing / greatest(m, walk.missing), 0) AS decades),
        walk -> walk.decades)"""
    year = f"least({FIRST_YEAR} + CAST(10 * {decades_to_median} AS INT), {LAST_YEAR})"
    return posterior.selectExpr("sentence_id", "n_tokens", f"{year} AS predicted_year")


def error(predictions: DataFrame, sentences: DataFrame) -> DataFrame:
    """Return one row with the MAE on dated sentences for the model and a median-year baseline."""
    labeled = sentences.filter(f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")
    by_year = (
        predictions.join(labeled, "sentence_id")
        .groupBy("year")
        .agg(*aliased_exprs(n="count(*)", missed_by="sum(abs(predicted_year - year))"))
    )
    return by_year.withColumn(
        "median", scalar_aggregate(by_year, "percentile(year, 0.5, n)")
    ).selectExpr(
        "coalesce(sum(n), 0) AS n_sentences",
        "sum(missed_by) / sum(n) AS mean_absolute_error",
        "sum(n * abs(year - median)) / sum(n) AS median_guess_error",
    )
