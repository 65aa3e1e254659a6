"""Model evaluation on held-out text and counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, try_divide

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate
from gramfold.operators.corpus import (
    HAS_STOP_WORD,
    StopWords,
    drop_stopwords,
    match_stopwords,
    extract_trigrams,
)
from gramfold.operators.counts import count_text_trigrams, total_counts
from gramfold.scale.joins import lookup_all, lookup_join, with_group_aggregates
from gramfold.scale.ordering import number_rows
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM

_RANKING_COLUMNS = {"probability": "p", "count": "r"}


def compute_coverage(
    model: DataFrame, sentences: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Count the trigram positions in the text by outcome: scored, or the reason they are not."""
    test_counts = materialize_unless_small(count_text_trigrams(sentences), "tests")
    contexts = model.selectExpr(*CONTEXT, "true AS known_context").distinct()
    joined = match_stopwords(test_counts, stop_words)
    joined = lookup_join(
        joined, model.selectExpr(*TRIGRAM, "p"), TRIGRAM, keys_from=test_counts
    )
    joined = lookup_join(joined, contexts, CONTEXT, keys_from=test_counts)
    outcome = f"""CASE WHEN {HAS_STOP_WORD} THEN 'stop_word'
                       WHEN p > 0 THEN 'scored'
                       WHEN p = 0 THEN 'zero'
                       WHEN known_context THEN 'unseen_word'
                       ELSE 'unseen_context' END"""
    report = joined.groupBy(*aliased_exprs(outcome=outcome)).agg(
        *aliased_exprs(n_positions="sum(n_positions)", n_trigrams="count(*)")
    )
    return report.withColumn(
        "share", col("n_positions") / scalar_aggregate(test_counts, "sum(n_positions)")
    )


def with_order_estimates(
    trigrams: DataFrame, counts: DataFrame, weight: str = "r"
) -> DataFrame:
    """Add trigram, bigram and unigram statistics for each row's last word from a count table.

    ``f3`` is the word's share of ``in_context``, its context's sum of ``weight``, and ``f2`` its
    relative frequency after the previous word; both are 0 if unseen. ``r_word`` is its count as
    a last word, and ``corpus`` holds N (``size``) and the distinct last word count (``n_words``).
    """
    trigram_weights = counts.selectExpr(*TRIGRAM, f"{weight} AS own")
    unigrams = materialize_unless_small(
        counts.groupBy("w3").agg(*aliased_exprs(r_word="sum(r)")), "words"
    )
    joined = lookup_all(
        trigrams,
        (trigram_weights, TRIGRAM),
        (
            trigram_weights.groupBy(*CONTEXT).agg(
                *aliased_exprs(in_context="sum(own)")
            ),
            CONTEXT,
        ),
        (counts.groupBy("w2", "w3").agg(*aliased_exprs(r_pair="sum(r)")), ["w2", "w3"]),
        (counts.groupBy("w2").agg(*aliased_exprs(r_previous="sum(r)")), ["w2"]),
        (unigrams, ["w3"]),
    )
    corpus_stats = scalar_aggregate(
        unigrams, "struct(coalesce(sum(r_word), 0) AS size, count(*) AS n_words)"
    )
    return joined.withColumn("corpus", corpus_stats).selectExpr(
        *trigrams.columns,
        "coalesce(try_divide(own, in_context), 0) AS f3",
        "coalesce(r_pair / r_previous, 0) AS f2",
        "coalesce(r_word, 0) AS r_word",
        "in_context",
        "corpus",
    )


def sentence_perplexity(
    model: DataFrame,
    sentences: DataFrame,
    stop_words: StopWords,
    weights: tuple[float, float, float] = (0.6, 0.3, 0.1),
) -> DataFrame:
    """Compute each sentence's perplexity over its trigrams without stop words, or null if none.

    ``weights`` interpolate the model's next-word probability with bigram and add-one unigram
    estimates, so that unseen trigrams and words can be scored too.
    """
    trigrams = drop_stopwords(extract_trigrams(sentences, ["sentence_id"]), stop_words)
    trigrams = materialize_unless_small(trigrams.drop("position"), "positions")
    estimates = ("f3", "f2", "(1 + r_word) / (corpus.size + corpus.n_words + 1)")
    interpolated = " + ".join(
        f"{float(weight)}D * ({sql})" for weight, sql in zip(weights, estimates)
    )
    scores = (
        with_order_estimates(trigrams, model, weight="p")
        .groupBy("sentence_id")
        .agg(
            *aliased_exprs(
                n_scored="count(*)", perplexity=f"exp(-avg(ln({interpolated})))"
            )
        )
    )
    scored = sentences.select("sentence_id").join(scores, "sentence_id", "left")
    return scored.selectExpr(
        "sentence_id", "coalesce(n_scored, 0) AS n_scored", "perplexity"
    )


def next_word_accuracy(
    model: DataFrame, sentences: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Compute top-1 and top-3 hits and mean reciprocal rank, ranking by probability and by count.

    The reciprocal rank needs every word's rank within its context, however large the context is.
    The candidates are therefore sorted and numbered globally, and each rank is derived from the
    row's offset from the first row of its context.
    """
    test_counts = materialize(
        drop_stopwords(count_text_trigrams(sentences), stop_words), "tests"
    )
    filtered_model = lookup_join(
        model, test_counts.selectExpr(*CONTEXT).distinct(), CONTEXT, "left_semi"
    )
    candidates = materialize(
        filtered_model.join(test_counts, TRIGRAM, "left"), "candidates"
    )
    covered_counts = lookup_join(
        test_counts, candidates.selectExpr(*CONTEXT).distinct(), CONTEXT, "left_semi"
    )

    def compute_rank_metrics(ranker: str, score_column: str) -> DataFrame:
        ordered = candidates.orderBy(*CONTEXT, desc(score_column), "w3")
        numbered = number_rows(ordered.selectExpr(*CONTEXT, "n_positions"), "place")
        ranks = with_group_aggregates(
            numbered.filter("n_positions > 0"),
            numbered,
            (CONTEXT, {"first": "min(place)"}),
        ).selectExpr("n_positions", "place - first + 1 AS rank")
        return ranks.selectExpr(
            f"'{ranker}' AS ranker",
            "coalesce(sum(if(rank = 1, n_positions, 0)), 0) AS n_top1",
            "coalesce(sum(if(rank <= 3, n_positions, 0)), 0) AS n_top3",
            "coalesce(sum(n_positions / rank), 0) AS reciprocals",
        )

    by_probability, by_count = (
        compute_rank_metrics(*ranker) for ranker in _RANKING_COLUMNS.items()
    )
    total_expr = "coalesce(sum(n_positions), 0)"
    totals = {
        "n_tests": scalar_aggregate(test_counts, total_expr),
        "n_answered": scalar_aggregate(covered_counts, total_expr),
    }
    mrr = "try_divide(reciprocals, n_tests) AS mrr"
    report = by_probability.union(by_count).withColumns(totals)
    return report.selectExpr("ranker", "n_tests", "n_answered", "n_top1", "n_top3", mrr)


def class_calibration(model: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Compare predicted mass with the share observed in an independent corpus, per count ``r``.

    Class 0 holds the test trigrams that are missing from the model.
    """
    test_counts = total_counts(test_rows).withColumnRenamed("r", "r_test")
    classes = (
        model.join(test_counts, TRIGRAM, "full")
        .groupBy(*aliased_exprs(r="coalesce(r, 0)"))
        .agg(
            *aliased_exprs(
                n_trigrams="count(p)",
                predicted="coalesce(max(p) * count(p), 0)",
                test_occurrences="coalesce(sum(r_test), 0)",
            )
        )
    )
    classes = materialize(classes, "classes")
    test_size = scalar_aggregate(classes, "sum(test_occurrences)")
    return classes.withColumn("observed", try_divide("test_occurrences", test_size))
