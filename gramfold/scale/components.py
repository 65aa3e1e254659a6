"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs
from gramfold.scale.joins import lookup_all, lookup_join
from gramfold.scale.scratch import materialize


def connected_components(edges: DataFrame, single_task_threshold: int = 0) -> DataFrame:
    """Label the 64-bit nodes of undirected ``(a, b)`` edges; returns ``(node, component)``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. The
    hash changes per iteration, so the graph shrinks by a constant factor each time and even a long
    chain converges in a logarithmic number of iterations. The loop ends when no edges remain, or
    when at most ``single_task_threshold`` remain, in which case a single task labels the rest.
    """
    mappings: list[DataFrame] = []
    while True:
        if single_task_threshold and edges.count() <= single_task_threshold:
            mappings.append(materialize(_label_in_single_task(edges), "merges"))
            break
        adjacency = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        label_sql = f"min_by(neighbour, xxhash64({len(mappings)}, neighbour))"
        mapping = materialize(
            adjacency.groupBy("node").agg(*aliased_exprs(component=label_sql)), "merges"
        )
        mappings.append(mapping)
        relabelled = lookup_all(
            edges,
            (mapping.toDF("a", "new_a"), ["a"]),
            (mapping.toDF("b", "new_b"), ["b"]),
        )
        remaining = relabelled.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(remaining.distinct(), "edges")
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), ["component"])
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label components in one task, using min-label hooking and pointer jumping."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.hstack(
            [np.empty((2, 0), np.int64), *(np.stack(b.columns) for b in batches)]
        )
        nodes, endpoint_indices = np.unique(pairs.ravel(), return_inverse=True)
        labels = np.arange(len(nodes))
        while True:
            low, high = np.sort(labels[endpoint_indices].reshape(pairs.shape), axis=0)
            if (low == high).all():
                break
            np.minimum.at(labels, high, low)
            while (labels != labels[labels]).any():
                labels = labels[labels]
        yield pa.record_batch([nodes, nodes[labels]], ["node", "component"])

    return (
        edges.select("a", "b")
        .coalesce(1)
        .mapInArrow(label_partition, "node bigint, component bigint")
    )
