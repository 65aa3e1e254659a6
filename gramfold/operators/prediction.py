"""Next-word prediction queries against a trigram model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from gramfold.functions.aggregates import sums
from gramfold.operators.counts import corpus_size
from gramfold.scale.joins import lookup_all, lookup_join
from gramfold.scale.ordering import top_k
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT


def top_next_words(model: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` next words per context with their ``rank``, breaking ties by word."""
    return top_k(model, CONTEXT, [desc("p"), "w3"], k)


def lookup_continuations(model: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the model rows matching any prefix ``(w1, w2)``. A null ``w2`` is a wildcard."""
    words = prefixes.filter("w2 IS NULL").selectExpr("w1", "true AS by_word")
    contexts = prefixes.filter("w2 IS NOT NULL").selectExpr(
        *CONTEXT, "true AS by_context"
    )
    matched = lookup_all(
        model,
        (materialize_unless_small(words.distinct(), "words"), ["w1"]),
        (materialize_unless_small(contexts.distinct(), "contexts"), CONTEXT),
    )
    return matched.filter("by_word OR by_context").selectExpr(*model.columns)


def _collect_top_k(
    ranked: DataFrame, keys: Sequence[str], score_col: str, alias: str
) -> DataFrame:
    """Collect the result of ``top_k`` into one row per key, with an array of at most k entries."""
    entry = f"struct(rank, w3 AS word, CAST({score_col} AS DOUBLE) AS score)"
    return ranked.groupBy(*keys).agg(expr(f"collect_list({entry}) AS {alias}"))


def suggest_with_backoff(
    model: DataFrame, requests: DataFrame, k: int = 3
) -> DataFrame:
    """Suggest ``k`` next words for each request, using the longest context found in the model.

    ``level`` 2 uses both words and scores by ``p``. Level 1 backs off to the request's last word
    and level 0 to no context; both score by relative frequency.
    """
    bigrams = materialize_unless_small(
        model.groupBy("w2", "w3").agg(*sums("r")), "pairs"
    )
    by_count = [desc("r"), "w3"]
    top_by_context = _collect_top_k(top_next_words(model, k), CONTEXT, "p", "level2")
    top_by_word = _collect_top_k(
        top_k(bigrams, ["w2"], by_count, k), ["w2"], "r", "level1"
    )
    top_words = top_k(bigrams.groupBy("w3").agg(*sums("r")), [], by_count, k)

    queries = requests.selectExpr(
        "request_id", *CONTEXT, "coalesce(w2, w1) AS last_word"
    ).distinct()
    joined = lookup_all(
        materialize_unless_small(queries, "requests"),
        (top_by_context, CONTEXT),
        (top_by_word.withColumnRenamed("w2", "last_word"), ["last_word"]),
    ).withColumns(
        {
            "level0": _collect_top_k(top_words, [], "r", "level0").scalar(),
            "n": corpus_size(bigrams),
        }
    )
    return joined.selectExpr(
        "request_id",
        "n",
        "CASE WHEN level2 IS NOT NULL THEN 2 WHEN level1 IS NOT NULL THEN 1 ELSE 0 END AS level",
        "inline(coalesce(level2, level1, level0))",
    ).selectExpr(
        "request_id",
        "rank",
        "word",
        "level",
        "if(level = 2, score, score / n) AS score",
    )


def complete_typed_words(
    model: DataFrame, requests: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` next words for each request's context that start with ``typed``.

    Comparing every request with every word of its context would be quadratic for a hot context.
    Instead, each word is truncated to the prefix lengths requested for its context, which allows
    an equi-join.
    """
    keys = [*CONTEXT, "typed"]
    queries = requests.filter("w1 IS NOT NULL AND w2 IS NOT NULL AND typed != ''")
    queries = materialize_unless_small(
        queries.selectExpr("request_id", *keys).distinct(), "requests"
    )
    prefix_lengths = queries.selectExpr(*CONTEXT, "length(typed) AS n_typed").distinct()
    prefixes = (
        lookup_join(model, prefix_lengths, CONTEXT, "inner")
        .filter("n_typed <= length(w3)")
        .selectExpr(*CONTEXT, "left(w3, n_typed) AS typed", "w3", "p")
    )
    ranked = top_k(prefixes, keys, [desc("p"), "w3"], k)
    return lookup_join(queries, ranked, keys, "inner").selectExpr(
        "request_id", "rank", "w3", "p"
    )


def build_best_answers(model: DataFrame) -> DataFrame:
    """Return the most probable trigram per two-word and one-word prefix for ``answer_requests``."""
    by_context = top_next_words(model.selectExpr("w1", "w2", "w3", "p"), 1)
    by_word = top_k(by_context, ["w1"], [desc("p"), "w2", "w3"], 1)
    answer_exprs = ["w2 AS answer_w2", "w3 AS answer_w3", "p"]
    return by_context.selectExpr("false AS one_word", *CONTEXT, *answer_exprs).union(
        by_word.selectExpr("true", "w1", "''", *answer_exprs)
    )


def answer_requests(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests to the output of ``build_best_answers``, with nulls for unknown prefixes."""
    keyed_requests = requests.selectExpr(
        "request_id", "w2 IS NULL AS one_word", "w1", "coalesce(w2, '') AS w2"
    )
    joined = lookup_join(keyed_requests, answers, ["one_word", *CONTEXT])
    return joined.selectExpr("request_id", "answer_w2", "answer_w3", "p")
