"""A next-word predictor that learns weights for trigram and bigram features.

The top candidates for each context and each previous word are generated from the corpus, then
ranked by a logistic regression trained on sentences. If neither lookup has a match, the prediction
falls back to the word that follows the most distinct contexts.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate, sums
from gramfold.learning import logistic
from gramfold.operators.corpus import extract_trigrams
from gramfold.operators.counts import count_text_trigrams
from gramfold.scale.joins import lookup_join, with_group_aggregates
from gramfold.scale.ordering import top_k
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM
from gramfold.sources.filesystem import join
from gramfold.sources.tables import save_table

# r = occurrences, n = distinct trigrams, 3 or 2 = n-gram order, "all" = total for the history.
FEATURES = {
    "commonest_in_context": "if(rank = 1, 1D, 0D)",
    "trigram_count": "log1p(r3)",
    "trigram_share": "r3 / greatest(all_r3, 1)",
    "context_count": "log1p(all_r3)",
    "bigram_count": "log1p(r2)",
    "bigram_share": "r2 / all_r2",
    "bigram_variety": "log1p(n2)",
    "bigram_variety_share": "n2 / all_n2",
    "word_variety": "log1p(all_n2)",
}

# Regularize toward plain backoff: the context's most common next word if there is one, otherwise
# the previous word's. The prior is equivalent to _PRIOR_WEIGHT candidates in the training data.
BACKOFF_COEFFICIENTS = dict.fromkeys(FEATURES, 0.0) | {
    "commonest_in_context": 2.0,
    "bigram_variety_share": 1.0,
}
_PRIOR_WEIGHT = 100


class Ranker(NamedTuple):
    """A trained predictor. Each field is saved in a subdirectory of the same name."""

    after_context: DataFrame
    after_word: DataFrame
    fallback: DataFrame
    coefficients: logistic.Coefficients

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Ranker":
        tables = (
            spark.read.parquet(join(model_dir, name)) for name in cls._fields[:-1]
        )
        return cls(*tables, logistic.load(spark, join(model_dir, "coefficients")))


def _build_backoff_ranker(counts: DataFrame, model_dir: str, k: int) -> Ranker:
    """Save the candidate and fallback tables, and return a ranker with backoff coefficients."""
    bigram_counts = counts.groupBy("w2", "w3").agg(
        *aliased_exprs(r2="sum(r)", n2="count(*)")
    )
    bigram_counts = materialize_unless_small(bigram_counts, "pairs")
    bigrams = with_group_aggregates(
        bigram_counts,
        bigram_counts,
        (["w2"], {"all_r2": "sum(r2)", "all_n2": "sum(n2)"}),
    )
    bigrams = materialize(bigrams, "bigrams")

    top_trigrams = materialize_unless_small(
        top_k(counts, CONTEXT, [desc("r"), "w3"], k), "best"
    )
    trigrams = with_group_aggregates(
        top_trigrams, counts, (CONTEXT, {"all_r3": "sum(r)"})
    )
    after_context = lookup_join(trigrams, bigrams, ["w2", "w3"], keys_from=top_trigrams)
    after_word = top_k(bigrams, ["w2"], [desc("n2"), desc("r2"), "w3"], k)
    fallback = bigrams.groupBy("w3").agg(*sums("n2")).orderBy(desc("n2"), "w3").limit(1)
    return Ranker(
        save_table(
            after_context.withColumnRenamed("r", "r3"), join(model_dir, "after_context")
        ),
        save_table(after_word.drop("rank"), join(model_dir, "after_word")),
        save_table(fallback, join(model_dir, "fallback")),
        BACKOFF_COEFFICIENTS,
    )


def _generate_candidates(ranker: Ranker, contexts: DataFrame) -> DataFrame:
    """Return the trigram and bigram candidates for each distinct context, with their features."""
    contexts = materialize_unless_small(contexts, "contexts")
    by_context = lookup_join(contexts, ranker.after_context, CONTEXT, "inner")
    by_word = lookup_join(contexts, ranker.after_word, ["w2"], "inner")
    # Each context has only two top-k lists, so the remaining work can stay partition-local.
    candidates = by_context.unionByName(by_word, allowMissingColumns=True).repartition(
        *CONTEXT
    )
    agg_exprs = {
        c: f"coalesce(max({c}), 0)" for c in candidates.columns if c not in TRIGRAM
    }
    return (
        candidates.groupBy(*TRIGRAM)
        .agg(*aliased_exprs(**agg_exprs))
        .withColumn("all_r3", expr("max(all_r3) OVER (PARTITION BY w1, w2)"))
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in FEATURES.items()))
    )


def train(
    counts: DataFrame, sentences: DataFrame, model_dir: str, k: int = 3
) -> Ranker:
    """Train on materialized trigram counts and sentences, and save the ranker to ``model_dir``."""
    ranker = _build_backoff_ranker(counts, model_dir, k)
    observed = materialize(count_text_trigrams(sentences), "seen")
    contexts = observed.groupBy(*CONTEXT).agg(
        *aliased_exprs(n_asked="sum(n_positions)")
    )
    candidates = _generate_candidates(ranker, contexts).join(observed, TRIGRAM, "left")
    # Aggregate candidates with identical features into one example. Unseen contexts with the same
    # previous word all share their features.
    count_aggs = aliased_exprs(
        n_asked="sum(n_asked)", n_right="coalesce(sum(n_positions), 0)"
    )
    candidates = materialize(candidates.groupBy(*FEATURES).agg(*count_aggs), "offered")

    weighted_labels = "stack(2, 1D, n_right, 0D, n_asked - n_right) AS (label, weight)"
    examples = candidates.selectExpr(weighted_labels, *FEATURES).filter("weight > 0")
    ranker = ranker._replace(
        coefficients=logistic.fit_near(examples, BACKOFF_COEFFICIENTS, _PRIOR_WEIGHT)
    )
    logistic.save(
        counts.sparkSession, ranker.coefficients, join(model_dir, "coefficients")
    )
    return ranker


def predict(ranker: Ranker, sentences: DataFrame) -> DataFrame:
    """Predict each token from the previous two, starting at the third token.

    Returns ``(sentence_id, position, actual, predicted, baseline)``. The baseline is the context's
    most frequent next word, or null for an unseen context.
    """
    trigrams = materialize_unless_small(
        extract_trigrams(sentences, ["sentence_id"]), "positions"
    )
    top_candidates = (
        _generate_candidates(ranker, trigrams.selectExpr(*CONTEXT).distinct())
        .withColumn("odds", logistic.log_odds(ranker.coefficients))
        .groupBy(*CONTEXT)
        .agg(
            *aliased_exprs(
                chosen="min_by(w3, struct(-odds, w3))",
                baseline="min(if(rank = 1, w3, NULL))",
            )
        )
    )
    predictions = lookup_join(trigrams, materialize(top_candidates, "choices"), CONTEXT)
    fallback = scalar_aggregate(ranker.fallback, "coalesce(min(w3), '')")
    return predictions.withColumn("predicted", coalesce("chosen", fallback)).selectExpr(
        "sentence_id", "position", "w3 AS actual", "predicted", "baseline"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the token count, model accuracy and baseline accuracy."""
    return predictions.selectExpr(
        "count(*) AS n_tokens",
        "avg(if(predicted = actual, 1D, 0D)) AS accuracy",
        "avg(if(baseline <=> actual, 1D, 0D)) AS baseline_accuracy",
    )
