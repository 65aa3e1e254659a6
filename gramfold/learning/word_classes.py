"""Induce word classes for a class-based model using information-theoretic co-clustering.

The objective is to maximise the mutual information between the classes of adjacent words (Brown et
al., 1992; Dhillon, Mallela and Modha, 2003). Each iteration reassigns a word to the class that best
predicts its neighbours' classes. Only the small class bigram matrix is collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs, sums
from gramfold.learning.convergence import warn_at_limit
from gramfold.operators.counts import total_counts
from gramfold.scale.joins import lookup_all, lookup_join, repeated_lookup
from gramfold.scale.ordering import number_rows
from gramfold.scale.scratch import materialize, make_iteration_materializer
from gramfold.schemas import CONTEXT
from gramfold.sources.tables import create_local_dataframe

# One in this many words keeps its class in each iteration. Updating all words at once would
# oscillate, because each update is based on its neighbours' previous classes.
_RESTING = 4

_FOLLOWS, _PRECEDES, _ITSELF = 0, 1, 2


def mutual_information(weights: np.ndarray) -> float:
    """Return the mutual information, in nats, between the rows and columns of a weight matrix."""
    positive = weights > 0
    if not positive.any():
        return 0.0
    joint = weights / weights.sum()
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return float(
        (joint[positive] * np.log(joint[positive] / independent[positive])).sum()
    )


def _build_neighbour_profiles(neighbours: DataFrame, n_classes: int) -> DataFrame:
    """Sum each word's weight ``r`` by neighbour class, returning ``(id, word_class, profile)``.

    A profile has one ``slot`` per following class, then one per preceding class, so its size is
    bounded regardless of the number of neighbours.
    """
    entry_expr = f"struct(side * {n_classes} + other_class AS slot, r)"
    agg_exprs = aliased_exprs(
        word_class=f"max(if(side = {_ITSELF}, other_class, NULL))",
        profile=f"collect_list({entry_expr}) FILTER (WHERE side != {_ITSELF})",
    )
    class_weights = neighbours.groupBy("id", "side", "other_class").agg(*sums("r"))
    return class_weights.groupBy("id").agg(*agg_exprs)


def _class_bigram_matrix(profiles: DataFrame, n_classes: int) -> np.ndarray:
    """Collect the total bigram weight for each ordered pair of classes."""
    cells = profiles.selectExpr("word_class", "inline(profile)").filter(
        f"slot < {n_classes}"
    )
    matrix = np.zeros((n_classes, n_classes))
    for from_class, to_class, weight in (
        cells.groupBy("word_class", "slot").sum("r").collect()
    ):
        matrix[from_class, to_class] = weight
    return matrix


def _reassign_classes(
    profiles: DataFrame, bigram_matrix: np.ndarray, iteration: int
) -> DataFrame:
    """Run one reassignment iteration and return the updated ``(id, word_class)`` rows."""
    smoothed = bigram_matrix + 0.5
    affinity = np.log(smoothed / np.outer(smoothed.sum(axis=1), smoothed.sum(axis=0)))
    slot_gains = np.vstack([affinity.T, affinity]).tolist()
    gains = create_local_dataframe(
        profiles.sparkSession,
        "slot int, gain array<double>",
        [range(len(slot_gains)), slot_gains],
    )
    scores_expr = (
        f"array({', '.join(f'sum(r * gain[{c}])' for c in range(len(bigram_matrix)))})"
    )
    cells = profiles.selectExpr("id", "word_class", "inline(profile)")
    scored = lookup_join(cells, gains, ["slot"]).groupBy("id", "word_class")
    scored = scored.agg(*aliased_exprs(score=scores_expr))
    best_class = "CAST(array_position(score, array_max(score)) - 1 AS INT)"
    skip_update = f"pmod(xxhash64({iteration}, id), {_RESTING}) = 0"
    return scored.selectExpr(
        "id", f"if({skip_update}, word_class, {best_class}) AS word_class"
    )


def induce_word_classes(
    df: DataFrame, n_classes: int = 32, tolerance: float = 0.002, max_passes: int = 100
) -> DataFrame:
    """Cluster the context words in ``df`` into classes, returning ``(word, weight, word_class)``.

    Classes are initialised round-robin by descending weight. Iteration stops when two consecutive
    passes improve the mutual information by less than the relative ``tolerance``. The best
    assignment found is returned, so the result is never worse than the initial one.
    """
    pairs = materialize(total_counts(df, CONTEXT), "pairs")
    words = pairs.selectExpr("stack(2, w1, w2) AS word", "r AS weight").groupBy("word")
    words = number_rows(
        words.agg(*sums("weight")).sort(["weight", "word"], ascending=[0, 1]), "id"
    )
    ids = words.selectExpr("id", "word")
    id_pairs = lookup_all(
        pairs, (ids.toDF("id1", "w1"), ["w1"]), (ids.toDF("id2", "w2"), ["w2"])
    )
    sides = (
        f"stack(2, id1, id2, {_FOLLOWS}, id2, id1, {_PRECEDES}) AS (id, other, side)"
    )
    # Add self-loops so that a single join fetches both a word's class and its neighbours' classes.
    edges = id_pairs.selectExpr(sides, "r").union(
        ids.selectExpr("id", "id", str(_ITSELF), "0L")
    )

    classes = ids.selectExpr("id", f"CAST((id - 1) % {n_classes} AS INT) AS word_class")
    best_classes = classes
    best_score = -1.0
    stalled_passes = 0
    store_pass, store_best = (
        make_iteration_materializer(df.sparkSession, name) for name in ("pass", "best")
    )
    with repeated_lookup(materialize(edges, "links"), ["other"]) as join_edges:
        for iteration in range(max_passes + 1):
            neighbours = join_edges(classes.toDF("other", "other_class"))
            profiles = store_pass(_build_neighbour_profiles(neighbours, n_classes))
            bigram_matrix = _class_bigram_matrix(profiles, n_classes)
            score = mutual_information(bigram_matrix)
            stalled_passes = (
                0 if score > (1 + tolerance) * best_score else stalled_passes + 1
            )
            if score > best_score:
                best_classes, best_score = (
                    store_best(profiles.select("id", "word_class")),
                    score,
                )
            if stalled_passes == 2:
                break
            classes = _reassign_classes(profiles, bigram_matrix, iteration)
    warn_at_limit("the search for word classes", iteration, max_passes)
    return words.join(best_classes, "id").selectExpr("word", "weight", "word_class")
