"""Deleted estimation with other orders, folds, splits and samples, plus alternative estimators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from gramfold.functions.aggregates import aliased_exprs, sums
from gramfold.functions.draws import DEFAULT_SEED, FOLD_KEY, hash_bit, hash_int
from gramfold.operators.corpus import (
    StopWords,
    normalize_words,
    stop_word_table,
    valid_rows,
    with_decade,
)
from gramfold.operators.counts import (
    corpus_size,
    frequency_classes,
    heldout_pairs,
    pooled_classes,
    trigram_counts,
    vocabulary_size,
)
from gramfold.operators.estimation import (
    class_probability,
    deleted_estimation,
    estimate,
    estimate_by_group,
    join_classes,
)
from gramfold.scale.scratch import materialize
from gramfold.schemas import CONTEXT, TRIGRAM


def estimate_lower_order_models(fold_rows: DataFrame) -> DataFrame:
    """Estimate ``w1`` unigrams (``gram_order`` 1, empty ``w2``) and context bigrams (order 2)."""
    bigrams = trigram_counts(fold_rows, CONTEXT)
    unigrams = bigrams.groupBy("w1").agg(*sums("r0", "r1", "r"))
    ngrams = unigrams.selectExpr("1 AS gram_order", "'' AS w2", "*").unionByName(
        bigrams.selectExpr("2 AS gram_order", "*")
    )
    model = estimate_by_group(materialize(ngrams, "grams"), ["gram_order"])
    return model.selectExpr("gram_order", *CONTEXT, "r", "p")


def decade_models(fold_rows: DataFrame) -> DataFrame:
    """Estimate a separate model for each publication decade."""
    counts = materialize(
        trigram_counts(with_decade(fold_rows), ["decade", *TRIGRAM]), "counts"
    )
    return estimate_by_group(counts, ["decade"]).selectExpr(
        "decade", *TRIGRAM, "r", "p"
    )


def build_normalized_model(
    ngrams: DataFrame, stop_words: StopWords, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the model after normalising the words of both the corpus and the stop list."""
    stop_list = normalize_words(
        stop_word_table(ngrams.sparkSession, stop_words), ["word"]
    )
    normalized = normalize_words(
        valid_rows(ngrams).selectExpr(*TRIGRAM, "year", "occurrences")
    )
    return deleted_estimation(normalized, materialize(stop_list, "stop-words"), seed)


def build_two_corpus_model(first: DataFrame, second: DataFrame) -> DataFrame:
    """Build a model using two corpora of any size as the folds, each held out for the other."""
    columns = [*TRIGRAM, "occurrences"]
    fold_rows = first.selectExpr(*columns, "0 AS fold").union(
        second.selectExpr(*columns, "1 AS fold")
    )
    return estimate(materialize(trigram_counts(fold_rows), "counts"))


def estimate_k_fold_classes(
    ngrams: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate class probabilities ``(c, n, t, p)`` by k-fold cross-validation.

    ``c`` is a trigram's count in the training folds, ``n`` is how often that count occurs and
    ``t`` is the total count of those trigrams in the held-out fold.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    fold_rows = ngrams.withColumn("fold", hash_int(FOLD_KEY, seed, digits=8) % n_folds)
    fold_sums = ", ".join(
        f"sum(if(fold = {fold}, occurrences, 0))" for fold in range(n_folds)
    )
    counts = fold_rows.groupBy(*TRIGRAM).agg(
        *aliased_exprs(r="sum(occurrences)", held=f"array({fold_sums})")
    )
    counts = materialize(counts.drop(*TRIGRAM), "counts")
    classes = (
        counts.selectExpr("r", "explode(held) AS held")
        .filter("r > held")
        .groupBy(*aliased_exprs(c="r - held"))
        .agg(*aliased_exprs(n="count(*)", t="sum(held)"))
    )
    return classes.withColumn("p", expr(f"t / n * {n_folds}") / corpus_size(counts))


def compute_seed_stability(
    ngrams: DataFrame, seeds: Sequence[int] = (42, 43, 44, 45, 46)
) -> DataFrame:
    """Compute each trigram's min, mean and max ``p`` across seeded splits, and how often it is 0.

    All splits are counted in one pass. Since ``p`` depends only on ``r``, the statistics are
    aggregated per class and joined to the trigrams once.
    """
    fold_columns = {
        f"fold{index}": hash_bit(FOLD_KEY, seed) for index, seed in enumerate(seeds)
    }
    r1_sums = ", ".join(f"sum(occurrences * {column})" for column in fold_columns)
    counts = ngrams.withColumns(fold_columns).groupBy(*TRIGRAM)
    counts = materialize(
        counts.agg(*aliased_exprs(r="sum(occurrences)", halves=f"array({r1_sums})")),
        "counts",
    )
    splits = counts.selectExpr("r", "posexplode(halves) AS (split, r1)")
    pairs = heldout_pairs(splits.selectExpr("split", "r - r1 AS r0", "r1"), ["split"])
    classes = class_probability(
        frequency_classes(pairs, ["split"]), corpus_size(counts)
    )
    summary = classes.groupBy("r").agg(
        *aliased_exprs(
            p_min=f"if(count(*) = {len(seeds)}, min(p), 0D)",
            p_mean=f"sum(p) / {len(seeds)}",
            p_max="max(p)",
            n_positive="count_if(p > 0)",
        )
    )
    return join_classes(counts, summary).selectExpr(
        *TRIGRAM,
        "r",
        *(f"coalesce({name}, 0D) AS {name}" for name in ("p_min", "p_mean", "p_max")),
        f"CAST({len(seeds)} - coalesce(n_positive, 0) AS INT) AS n_zero",
    )


def estimate_sampled_classes(ngrams: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Estimate class probabilities from all rows of a 1-in-16 hash sample of trigrams.

    N must still cover every row, so unsampled rows are aggregated in the same pass under a single
    null key, which each task reduces to one row before the shuffle.
    """
    flagged = ngrams.withColumn("sampled", hash_int(TRIGRAM, None, digits=1) == 0)
    fold_rows = flagged.withColumn(
        "fold", when(col("sampled"), hash_bit(FOLD_KEY, seed)).otherwise(0)
    )
    keyed = fold_rows.selectExpr(
        *(f"if(sampled, {w}, NULL) AS {w}" for w in TRIGRAM), "fold", "occurrences"
    )
    counts = trigram_counts(keyed).selectExpr(
        "w1 IS NOT NULL AS sampled", "r0", "r1", "r"
    )
    counts = materialize(counts, "counts")
    classes = pooled_classes(counts.filter("sampled")).toDF(
        "c", "n_sampled", "t_sampled"
    )
    return classes.withColumn("p", expr("t_sampled / n_sampled") / corpus_size(counts))


def compare_estimators(counts: DataFrame) -> DataFrame:
    """Compare four estimates of the held-out count of a trigram seen ``c`` times in one fold.

    They are deleted estimation, held-out estimation in each direction, Good-Turing and add-one.
    """
    classes = frequency_classes(heldout_pairs(counts)).selectExpr("*", "n0 + n1 AS n")
    next_class = classes.selectExpr("r - 1 AS r", "n AS n_next")
    corpus_stats = {"half": corpus_size(counts) / 2, "n_words": vocabulary_size(counts)}
    return (
        classes.join(next_class, "r", "left")
        .withColumns(corpus_stats)
        .selectExpr(
            "r AS c",
            "n",
            "(t01 + t10) / n AS deleted",
            "try_divide(t01, n0) AS heldout_01",
            "try_divide(t10, n1) AS heldout_10",
            "(r + 1D) * n_next / n AS good_turing",
            "(r + 1D) * half / (half + pow(n_words, 3)) AS add_one",
        )
    )


def estimate_unseen_probability(counts: DataFrame) -> DataFrame:
    """Return a one-row estimate for class 0 (trigrams unseen in a fold), which the model omits.

    Its held-out mass is that of the trigrams found in only one fold. Each fold has
    ``n_words ** 3`` possible trigrams, and the mass is divided evenly among the unseen ones.
    """
    totals = counts.selectExpr(
        "coalesce(sum(r), 0) AS n_total",
        "count_if(r0 > 0) + count_if(r1 > 0) AS n_seen",
        "coalesce(sum(r) FILTER (WHERE r0 = 0 OR r1 = 0), 0) AS t_unseen",
    )
    mass_expr = "try_divide(t_unseen, n_total)"
    return totals.withColumn("n_words", vocabulary_size(counts)).selectExpr(
        "n_total",
        "n_words",
        "n_seen",
        "t_unseen",
        f"{mass_expr} AS unseen_mass",
        f"try_divide({mass_expr}, 2 * pow(n_words, 3) - n_seen) AS p_unseen",
    )
