"""Phrase generation from a prefix, by exact search or random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gramfold.functions.aggregates import aliased_exprs
from gramfold.functions.draws import DEFAULT_SEED, hash_int
from gramfold.scale.joins import (
    indexed,
    lookup_join,
    repeated_lookup,
    with_group_aggregates,
)
from gramfold.scale.ordering import running_sum, top_k
from gramfold.scale.scratch import materialize
from gramfold.schemas import CONTEXT, TRIGRAM

_NEXT_CONTEXT = ["w2", "w3"]


def find_best_phrases(
    model: DataFrame, prefixes: DataFrame, max_words: int = 5
) -> DataFrame:
    """Return each distinct prefix's longest continuation of up to ``max_words`` words.

    Ties are broken by highest probability. The search is exact and uses Viterbi-style backward
    dynamic programming: a context's best phrase is one transition followed by the best shorter
    phrase of the next context. Each pass keeps one row per context, and no paths are enumerated.
    """
    nonzero = model.filter("p > 0")
    transitions = with_group_aggregates(
        nonzero, nonzero, (CONTEXT, {"total": "sum(p)"})
    )
    transitions = materialize(
        transitions.selectExpr(*TRIGRAM, "p / total AS weight"), "steps"
    )
    order = [desc("n_words"), desc("probability"), "w3"]
    columns = [*CONTEXT, "n_words", "probability", "words"]

    phrases = transitions.selectExpr(
        "*", "1 AS n_words", "weight AS probability", "array(w3) AS words"
    )
    with repeated_lookup(transitions, _NEXT_CONTEXT, "left") as join_transitions:
        for _ in range(max_words - 1):
            best = materialize(
                top_k(phrases, CONTEXT, order, 1).selectExpr(*columns), "phrases"
            )
            phrases = join_transitions(
                best.toDF(*_NEXT_CONTEXT, *columns[2:])
            ).selectExpr(
                *TRIGRAM,
                "1 + coalesce(n_words, 0) AS n_words",
                "weight * coalesce(probability, 1D) AS probability",
                "concat(array(w3), coalesce(words, array())) AS words",
            )
        best = top_k(phrases, CONTEXT, order, 1).selectExpr(*columns)
        requested_phrases = best.join(prefixes.selectExpr(*CONTEXT).distinct(), CONTEXT)
        return materialize(requested_phrases, "phrases")


def _build_sampling_table(counts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Assign each trigram its sampling interval ``[low, high)`` within its context.

    A context's range is split into as many equal-width cells as it has words, and a trigram gets
    a row for each cell it overlaps (Chen and Asau's guide table). This at most doubles the table,
    and a random draw is resolved by an equi-join that matches two rows on average.
    """
    cumulative = running_sum(
        counts.selectExpr(*TRIGRAM, "r"), CONTEXT, ["w3"], "r", "high"
    )
    next_contexts = contexts.toDF(*_NEXT_CONTEXT, "next_total", "next_width")
    with_totals = lookup_join(cumulative, contexts, CONTEXT, keys_from=counts)
    return lookup_join(
        with_totals, next_contexts, _NEXT_CONTEXT, keys_from=counts
    ).selectExpr(
        *TRIGRAM,
        "explode(sequence((high - r) DIV width, (high - 1) DIV width)) AS cell",
        "high - r AS low",
        "high",
        "next_total",
        "next_width",
    )


def sample_phrases(
    counts: DataFrame, requests: DataFrame, max_words: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a count-weighted continuation for each request, as ``(request_id, step, word)``.

    Each random draw depends only on the seed, the request and the step. A phrase ends early if
    its context has no continuation.
    """
    size_exprs = aliased_exprs(total="sum(r)", width="(sum(r) - 1) DIV count(*) + 1")
    contexts = materialize(counts.groupBy(*CONTEXT).agg(*size_exprs), "contexts")
    sampling_table = materialize(_build_sampling_table(counts, contexts), "choices")
    distinct_requests = requests.selectExpr("request_id", *CONTEXT).distinct()
    walks = lookup_join(
        distinct_requests, contexts, CONTEXT, "inner", keys_from=requests
    )
    walks = walks.selectExpr("*", "CAST(array() AS ARRAY<STRING>) AS words")

    with indexed(sampling_table, [*CONTEXT, "cell"]) as join_sampling_table:
        for step in range(1, max_words + 1):
            draw = hash_int(["request_id", str(step)], seed, digits=15) % col("total")
            with_draw = walks.withColumn("draw", draw).selectExpr(
                "*", "draw DIV width AS cell"
            )
            # A finished random walk has a null total and draw, so it is unmatched and
            # its words are unchanged.
            walks = (
                join_sampling_table(with_draw)
                .filter("draw IS NULL OR (draw >= low AND draw < high)")
                .selectExpr(
                    "request_id",
                    "w2 AS w1",
                    "w3 AS w2",
                    "next_total AS total",
                    "next_width AS width",
                    "if(w3 IS NULL, words, array_append(words, w3)) AS words",
                )
            )
    words = walks.selectExpr("request_id", "posexplode(words) AS (index, word)")
    return words.selectExpr("request_id", "index + 1 AS step", "word")
