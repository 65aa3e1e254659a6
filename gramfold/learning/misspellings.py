"""A classifier for spelling errors in variant pairs, trained on editors' labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from gramfold.functions.aggregates import aliased_exprs
from gramfold.learning import logistic
from gramfold.operators.spelling import (
    SIDE_COLUMNS,
    filter_complete_pairs,
    look_up_sides,
)
from gramfold.scale.joins import lookup_join
from gramfold.scale.scratch import materialize
from gramfold.schemas import TRIGRAM
from gramfold.sources.tables import create_local_dataframe


def _equal_after_replace_sql(pattern: str, replacement: str = "") -> str:
    cleaned = (
        f"regexp_replace(text_{side}, r'{pattern}', '{replacement}')"
        for side in SIDE_COLUMNS
    )
    return " = ".join(cleaned)


# Pairs are unordered, so every feature is symmetric in the two sides.
FEATURES = {
    "identical": "text_a = text_b",
    "same_letters": "collate(text_a, 'UNICODE_CI_AI') = collate(text_b, 'UNICODE_CI_AI')",
    "same_but_doubling": _equal_after_replace_sql(r"(.)\1++", "$1"),
    "same_but_punctuation": _equal_after_replace_sql(r"\p{P}"),
    "same_length": "length(text_a) = length(text_b)",
    "far_apart": "levenshtein(text_a, text_b, 2) < 0",
    "one_unseen": "least(r_a, r_b) = 0",
    **{
        f"{func}_{metric}": f"log1p({func}({metric}_a, {metric}_b))"
        for metric in ("r", "books", "word_r")
        for func in ("least", "greatest")
    },
}

_SCORE_BINS = 10_000


def pair_features(ngrams: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute string similarity and corpus frequency features for each complete pair.

    ``role`` is "test" for labeled pairs whose id is a multiple of 5, and "train" for the other
    labeled pairs.
    """
    usage_aggs = aliased_exprs(r="sum(occurrences)", books="sum(greatest(books, 1))")
    counts = materialize(ngrams.groupBy(*TRIGRAM).agg(*usage_aggs), "counts")
    word_counts = (
        counts.selectExpr("r", "stack(3, w1, w2, w3) AS word").groupBy("word").sum("r")
    )
    first_difference = (
        "CASE WHEN a_w1 != b_w1 THEN {} WHEN a_w2 != b_w2 THEN {} ELSE {} END"
    )
    pairs = filter_complete_pairs(pairs).selectExpr(
        "*",
        *(
            f"concat_ws(' ', {', '.join(keys)}) AS text_{side}"
            for side, keys in SIDE_COLUMNS.items()
        ),
        *(
            f"{first_difference.format(*keys)} AS word_{side}"
            for side, keys in SIDE_COLUMNS.items()
        ),
    )
    enriched = look_up_sides(pairs, counts, "r", "books")
    for side in SIDE_COLUMNS:
        side_counts = word_counts.toDF(f"word_{side}", f"word_r_{side}")
        enriched = lookup_join(enriched, side_counts, [f"word_{side}"], keys_from=pairs)
    return enriched.fillna(0).selectExpr(
        "pair_id",
        """CASE WHEN verdict IS NULL OR verdict NOT IN ('error', 'accepted') THEN 'unlabelled'
                WHEN pmod(pair_id, 5) = 0 THEN 'test'
                ELSE 'train' END AS role""",
        "if(verdict <=> 'error', 1D, 0D) AS label",
        *(f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items()),
    )


def train(features: DataFrame) -> logistic.Coefficients:
    """Fit the coefficients using only the training split of the materialized features."""
    examples = features.filter("role = 'train'").selectExpr("*", "1D AS weight")
    return logistic.fit(examples, list(FEATURES), l2=0.01)


def score(features: DataFrame, coefficients: logistic.Coefficients) -> DataFrame:
    """Return ``(pair_id, role, label, score)``; the score is the spelling error probability."""
    probability = 1 / (1 + exp(-logistic.log_odds(coefficients)))
    return features.select("pair_id", "role", "label", probability.alias("score"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of test metrics: class counts, accuracy and ROC AUC.

    The AUC is approximated from a histogram of the scores with a fixed number of bins.
    """
    histogram = (
        predictions.filter("role = 'test'")
        .groupBy(*aliased_exprs(bin=f"floor(score * {_SCORE_BINS})"))
        .agg(
            *aliased_exprs(errors="count_if(label = 1)", accepted="count_if(label = 0)")
        )
    )
    n_errors = n_accepted = n_correct = concordant_pairs = 0
    for score_bin, errors, accepted in sorted(histogram.collect()):
        concordant_pairs += errors * (n_accepted + accepted / 2)
        n_correct += errors if score_bin >= _SCORE_BINS / 2 else accepted
        n_errors = n_errors + errors
        n_accepted = n_accepted + accepted
    accuracy = n_correct / (n_errors + n_accepted) if n_errors + n_accepted else None
    auc = (
        concordant_pairs / (n_errors * n_accepted) if n_errors and n_accepted else None
    )
    schema = (
        "n_errors bigint, n_accepted bigint, accuracy double, area_under_roc double"
    )
    return create_local_dataframe(
        predictions.sparkSession, schema, [[n_errors], [n_accepted], [accuracy], [auc]]
    )
