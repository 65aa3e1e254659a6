"""Usage statistics: context entropy, collocations and trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from gramfold.functions.aggregates import aliased_exprs, sums
from gramfold.operators.corpus import with_decade
from gramfold.operators.counts import corpus_size, total_counts
from gramfold.scale.joins import lookup_join, with_group_aggregates
from gramfold.scale.ordering import top_k
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import small_tasks, materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM


def context_entropy(counts: DataFrame) -> DataFrame:
    """Compute each context's next-word entropy in bits, using one aggregation and no join.

    For a context with total count T, the entropy is ``ln T - sum(r ln r) / T``. This suffers from
    catastrophic cancellation when one word dominates, so the sum uses exact decimals and the most
    frequent word's term is computed separately.
    """
    term = "CAST(r * ln(r) AS DECIMAL(36, 15))"
    contexts = counts.groupBy(*CONTEXT).agg(
        *aliased_exprs(
            n_continuations="count(*)",
            occurrences="sum(r)",
            top="max(r)",
            other_terms=f"CAST(sum({term}) - max({term}) AS DOUBLE)",
        )
    )
    n_other = "(occurrences - top)"
    nats = f"({n_other} * ln(occurrences) - other_terms + top * log1p({n_other} / top)) / occurrences"
    return contexts.selectExpr(
        *CONTEXT,
        "n_continuations",
        "occurrences",
        "top / occurrences AS top_share",
        f"least({nats} / ln(2), log2(n_continuations)) AS entropy_bits",
    )


def score_collocations(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute each trigram's ``expected`` count under word independence, and its ``lift``."""
    marginals = (([word], {f"r_{word}": "sum(r)"}) for word in TRIGRAM)
    frequent = with_group_aggregates(
        counts.filter(f"r >= {int(min_count)}"), counts, *marginals
    )
    expected = "(r_w1 / n) * (r_w2 / n) * r_w3"
    return frequent.withColumn("n", corpus_size(counts)).selectExpr(
        *TRIGRAM, "r", f"{expected} AS expected", f"r / ({expected}) AS lift"
    )


def compute_year_series(corpus: DataFrame, radius: int = 3) -> DataFrame:
    """Compute each trigram's share per observed year, raw and smoothed over +/- ``radius`` years."""
    # Cast to bigint so that the window bounds cannot overflow.
    dated = corpus.filter("year IS NOT NULL").withColumn(
        "year", col("year").cast("bigint")
    )
    window_years = f"explode(sequence(year - {int(radius)}, year + {int(radius)}))"
    totals = (
        total_counts(dated, ["year"])
        .selectExpr("r", "year AS own", f"{window_years} AS near")
        .groupBy(*aliased_exprs(year="near"))
        .agg(*aliased_exprs(in_year="sum(if(own = near, r, 0))", in_span="sum(r)"))
    )
    # Aggregating first limits each window partition to one row per year, even for hot trigrams.
    window = Window.partitionBy(*TRIGRAM).orderBy("year").rangeBetween(-radius, radius)
    yearly = total_counts(dated, [*TRIGRAM, "year"]).withColumn(
        "around", F.sum("r").over(window)
    )
    with small_tasks(yearly):
        yearly = materialize_unless_small(yearly, "yearly")
    shares = lookup_join(
        yearly, materialize_unless_small(totals, "years"), ["year"], keys_from=dated
    )
    return shares.selectExpr(
        *TRIGRAM,
        "CAST(year AS INT) AS year",
        "r AS occurrences",
        "r / in_year AS share",
        "around / in_span AS smoothed_share",
    )


def rising_trigrams(corpus: DataFrame, k: int = 20, min_count: int = 10) -> DataFrame:
    """Return the top ``k`` trigrams per decade by growth in share since the previous decade.

    Both counts use add-one smoothing, so that a new trigram has a finite ``growth``.
    """
    keys = ["decade", *TRIGRAM]
    counts = materialize(
        with_decade(corpus).groupBy(*keys).agg(*sums("occurrences")), "counts"
    )
    next_decade = "try_add(decade, 10) AS decade"
    previous_counts = counts.selectExpr(
        next_decade, *TRIGRAM, "occurrences AS previous"
    )
    candidates = (
        counts.filter(f"occurrences >= {int(min_count)}")
        .join(previous_counts, keys, "left")
        .fillna({"previous": 0})
        .selectExpr("*", "(occurrences + 1D) / (previous + 1D) AS ratio")
    )
    totals = counts.groupBy("decade").agg(*aliased_exprs(total="sum(occurrences)"))
    previous_totals = totals.selectExpr(next_decade, "total AS total_before")
    # Totals are constant within a decade, so they can be joined after ranking.
    ranked = top_k(candidates, ["decade"], [desc("ratio"), *TRIGRAM], k)
    return (
        ranked.join(totals, "decade")
        .join(previous_totals, "decade")
        .withColumn("growth", expr("ratio * (total_before / total)"))
        .selectExpr("decade", "rank", *TRIGRAM, "occurrences", "previous", "growth")
    )


def compare_corpora(
    a: DataFrame, b: DataFrame, min_log_likelihood: float = 15.13
) -> DataFrame:
    """Return the trigrams that are significantly more frequent in one corpus than in the other.

    Uses the log-likelihood ratio test of Rayson and Garside (2000). The default threshold
    corresponds to a p-value of 0.0001. If either corpus is empty, no trigram is significant.
    """
    combined = a.selectExpr(*TRIGRAM, "occurrences AS r_a", "0L AS r_b").union(
        b.selectExpr(*TRIGRAM, "0L", "occurrences")
    )
    counts = materialize(combined.groupBy(*TRIGRAM).agg(*sums("r_a", "r_b")), "counts")
    totals = counts.selectExpr(
        "sum(CAST(r_a AS DECIMAL(38)))", "sum(CAST(r_b AS DECIMAL(38)))"
    )
    size_a, size_b = (float(total or 0) for total in totals.first())
    pooled_share = f"((double(r_a) + r_b) / {size_a + size_b or 1}D)"
    share_a = f"(r_a / {size_a or 1}D)"
    share_b = f"(r_b / {size_b or 1}D)"
    terms = (
        f"if({count} > 0, {count} * ln({share} / {pooled_share}), 0)"
        for count, share in (("r_a", share_a), ("r_b", share_b))
    )
    return counts.selectExpr(
        "*",
        f"2 * ({' + '.join(terms)}) AS log_likelihood",
        f"if({share_a} > {share_b}, 'a', 'b') AS commoner_in",
    ).filter(col("log_likelihood") >= min_log_likelihood)
