"""Logistic regression, stored as a small coefficient table that any SQL engine can score with."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gramfold.learning.convergence import warn_at_limit
from gramfold.sources.tables import create_local_dataframe

# Maps each feature column, and the intercept, to its coefficient.
Coefficients = dict[str, float]

INTERCEPT = "intercept"
MAX_PASSES = 200

_TOLERANCE = 1e-4

# Coarse enough to round away floating-point noise from summation order, so fits are reproducible.
_DECIMALS = 6


def fit(examples: DataFrame, features: Sequence[str], l2: float) -> Coefficients:
    """Fit a model to materialized examples with a 0/1 ``label`` and a ``weight``.

    If either class is missing, return an intercept-only model with the smoothed log odds.
    """
    pos_weight, neg_weight = _label_weights(examples)
    if not (pos_weight and neg_weight):
        return {INTERCEPT: math.log((pos_weight + 1) / (neg_weight + 1))}
    estimator = LogisticRegression(
        weightCol="weight", regParam=l2, maxIter=MAX_PASSES, tol=1e-4
    )
    model = estimator.fit(
        examples.select("label", "weight", _assemble_features(features))
    )
    warn_at_limit("logistic regression", model.summary.totalIterations, MAX_PASSES)
    return _round_coefficients(
        zip([INTERCEPT, *features], [model.intercept, *model.coefficients])
    )


def fit_near(
    examples: DataFrame, prior: Coefficients, prior_weight: float
) -> Coefficients:
    """Fit the features in ``prior``, with an L2 penalty toward its coefficients instead of zero.

    The penalty does not scale with the dataset. It is equivalent to about ``prior_weight``
    examples, so the prior dominates small datasets and has little effect on large ones. If either
    class is missing, the prior's coefficients are kept.

    Uses Newton's method, initialized at the prior, and halves any step that worsens the objective.
    Unlike MLlib's iteratively reweighted least squares, the iteration count therefore does not
    grow with the sample weights.
    """
    pos_weight, neg_weight = _label_weights(examples)
    if not (pos_weight and neg_weight):
        return {INTERCEPT: math.log((pos_weight + 1) / (neg_weight + 1)), **prior}
    columns = ("label", "weight", "1", *prior)
    train_df = examples.selectExpr(
        *(f"double({sql}) AS c{i}" for i, sql in enumerate(columns))
    )
    initial = np.array([0.0, *prior.values()])
    delta = step = penalty = np.zeros(len(initial))
    best_objective = math.inf
    for iteration in range(1, MAX_PASSES + 1):
        trial_delta = delta + step
        loss, gradient, hessian = _loss_and_derivatives(train_df, initial + trial_delta)
        if loss + penalty @ trial_delta**2 / 2 > best_objective * (1 + 1e-12):
            step = step / 2
            continue
        penalty = np.full(
            len(initial), prior_weight * hessian[0, 0] / (pos_weight + neg_weight)
        )
        penalty[0] = 0
        delta = trial_delta
        best_objective = loss + penalty @ trial_delta**2 / 2
        step = -np.linalg.lstsq(hessian + np.diag(penalty), gradient + penalty * delta)[
            0
        ]
        if np.abs(step).max() < _TOLERANCE:
            delta = delta + step
            break
    warn_at_limit("logistic regression", iteration, MAX_PASSES)
    return _round_coefficients(zip([INTERCEPT, *prior], initial + delta))


def _loss_and_derivatives(
    train_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian over rows of ``(label, weight, *features)``."""
    dim = len(coefficients)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + dim + dim * dim)
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.columns])
            label = values[0]
            weight = values[1]
            features = values[2:]
            logits = coefficients @ features
            pos_loss = np.logaddexp(0, -logits)
            neg_loss = np.logaddexp(0, logits)
            loss = weight @ (label * pos_loss + (1 - label) * neg_loss)
            gradient = features @ (weight * (np.exp(-pos_loss) - label))
            hessian = features * (weight * np.exp(-pos_loss - neg_loss)) @ features.T
            sums += [loss, *gradient, *hessian.ravel()]
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partials = train_df.mapInArrow(aggregate_partition, "cell bigint, value double")
    sums = np.array(
        [value for _, value in sorted(partials.groupBy("cell").sum("value").collect())]
    )
    return sums[0], sums[1 : 1 + dim], sums[1 + dim :].reshape(dim, dim)


def _label_weights(examples: DataFrame) -> list[float]:
    totals = examples.selectExpr(
        "sum(weight * label)", "sum(weight * (1 - label))"
    ).first()
    return [total or 0 for total in totals]


def _assemble_features(features: Sequence[str]) -> Column:
    values = expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    return array_to_vector(values).alias("features")


def _round_coefficients(named_values: Iterable[tuple[str, float]]) -> Coefficients:
    return {name: round(float(value), _DECIMALS) for name, value in named_values}


def log_odds(coefficients: Coefficients) -> Column:
    """Build the model's log-odds expression over the feature columns."""
    terms = (
        f"({value!r}D)" if feature == INTERCEPT else f"({value!r}D) * `{feature}`"
        for feature, value in sorted(coefficients.items())
    )
    return expr(" + ".join(terms))


def save(spark: SparkSession, coefficients: Coefficients, path: str) -> None:
    """Write the model as a new table of ``(feature, coefficient)``."""
    columns = [list(coefficients), list(coefficients.values())]
    create_local_dataframe(
        spark, "feature string, coefficient double", columns
    ).write.parquet(str(path))


def load(spark: SparkSession, path: str) -> Coefficients:
    return dict(spark.read.parquet(str(path)).collect())
