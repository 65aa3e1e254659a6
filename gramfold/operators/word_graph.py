"""Word adjacency graph and PageRank centrality."""

from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs, scalar_aggregate, sums
from gramfold.scale.joins import lookup_all, repeated_lookup
from gramfold.scale.scratch import materialize, make_iteration_materializer


def build_word_edges(ngrams: DataFrame) -> DataFrame:
    """Return ``(source, target, weight)`` edges, weighted by the count of each adjacent pair."""
    bigrams = ngrams.selectExpr(
        "stack(2, w1, w2, w2, w3) AS (source, target)", "occurrences AS weight"
    )
    return bigrams.groupBy("source", "target").agg(*sums("weight"))


def word_centrality(
    ngrams: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank and return ``(word, score)`` with scores that sum to 1.

    Scores of dangling nodes are redistributed uniformly across all words. Iterations use numeric
    ids and are materialized, so losing an executor requires recomputing at most one iteration.
    """
    edges = materialize(build_word_edges(ngrams), "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (word, outgoing)"
    )
    vertices = endpoints.groupBy("word").agg(*sums("outgoing"))
    vertices = materialize(
        vertices.selectExpr("*", "monotonically_increasing_id() AS id"), "words"
    )
    n_words = max(vertices.count(), 1)
    links = lookup_all(
        edges,
        (vertices.toDF("source", "outgoing", "id"), ["source"]),
        (vertices.selectExpr("word AS target", "id AS to"), ["target"]),
    ).selectExpr("id", "to", "weight / outgoing AS share")
    # Zero-weight self-loops keep words with no incoming edges in the result.
    links = materialize(links.union(vertices.selectExpr("id", "id", "0D")), "links")

    scores = vertices.selectExpr("id", f"1D / {n_words} AS score")
    inflow_exprs = aliased_exprs(inflow=f"{float(damping)}D * sum(score * share)")
    materialize_iteration = make_iteration_materializer(ngrams.sparkSession, "scores")
    with repeated_lookup(links, ["id"]) as join_links:
        for _ in range(iterations):
            contribs = materialize_iteration(
                join_links(scores).groupBy(*aliased_exprs(id="to")).agg(*inflow_exprs)
            )
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            base_score = scalar_aggregate(contribs, f"(1 - sum(inflow)) / {n_words}")
            scores = contribs.select(
                "id", (base_score + contribs.inflow).alias("score")
            )
    return vertices.join(scores, "id").selectExpr("word", "score")
