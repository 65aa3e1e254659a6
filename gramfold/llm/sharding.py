"""Weighted hierarchical sharding across regions, racks and shards (CRUSH, Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child gets an exponentially distributed score
from a hash of the key and its own name, with its weight as the rate, and the lowest score is
selected. Scores are independent of other children, so a weight change only moves rows into or out
of the subtrees containing that weight, never between two siblings whose weights are unchanged.
Uses only built-in Spark functions.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm.expressions import let
from gramfold.scale.ordering import number_rows

_LEVELS = ("region", "rack", "shard")
_PLACEMENT_COLUMNS = (*_LEVELS, "slot")
_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double{}>>"
_TREE_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    ", children: "
    + _NODES_SCHEMA_TEMPLATE.format(", children: " + _NODES_SCHEMA_TEMPLATE.format(""))
)


class Shard(NamedTuple):
    """A leaf of the placement tree. Rack and region weights are the sum of their shard weights.

    A ``joining`` shard adds no weight to a rack or region that has established shards, so adding
    it anywhere only moves rows to that shard. Clearing the flag later rebalances racks and regions.
    """

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    joining: bool = False


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Return ``num_shards`` equally weighted shards, filling racks and regions sequentially."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{shard_id // shards_per_region}",
            f"rack-{shard_id // shards_per_rack}",
            shard_id,
        )
        for shard_id in range(num_shards)
    ]


def build_scale_out_layout(num_shards: int) -> list[Shard]:
    """Return a uniform layout of ``num_shards`` shards plus one marked as ``joining``."""
    *existing_shards, new_shard = build_uniform_layout(num_shards + 1)
    return [*existing_shards, new_shard._replace(joining=True)]


def place(key: Column, layout: Sequence[Shard]) -> Column:
    """Return a key's ``(region, rack, shard)`` struct, determined only by the key and layout."""
    if len({shard.shard for shard in layout}) != len(layout):
        raise ValueError("a shard number is used twice")
    if not all(0 <= s.weight < math.inf for s in layout) or not any(
        s.weight for s in layout
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def descend(nodes: Column, path: list[Column]) -> Column:
        def visit_node(selected_node: Column) -> Column:
            if len(path) < 2:
                return descend(selected_node.children, [*path, selected_node["name"]])
            names = [*path, selected_node["name"].cast("int")]
            return struct(*(name.alias(level) for name, level in zip(names, _LEVELS)))

        return let(_select_rendezvous_node(nodes, key, len(path)), visit_node)

    tree = _build_subtrees([shard for shard in layout if shard.weight], 0)
    return descend(from_json(lit(json.dumps(tree)), _TREE_SCHEMA), [])


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index per shard.

    Slots are ordered by key hash, so each shard is read in shuffled order. They are numbered per
    range partition and then offset, so no task has to hold an entire shard.

    Null is treated as a regular key. Rows with duplicate keys share a shard but get distinct slots.
    Other columns, including null, empty or long text, do not affect the shard. Empty input returns
    an empty result. The four new columns overwrite existing columns with the same names.
    """
    payload_df = df.drop(*_PLACEMENT_COLUMNS)
    placed_df = payload_df.select(
        struct("*").alias("row"),
        place(col(key), layout).alias("place"),
        xxhash64(key).alias("order"),
        # Lets the sort split a hot key across several range partitions.
        spark_partition_id().alias("origin"),
    ).selectExpr("row", "place.*", "order", "origin")
    sorted_df = placed_df.orderBy("shard", "order", "origin").drop("order", "origin")
    numbered_df = number_rows(sorted_df, "number")
    shard_offsets_df = numbered_df.groupBy("shard").agg(
        *aliased_exprs(first="min(number)")
    )
    joined_df = numbered_df.join(broadcast(shard_offsets_df), "shard")
    return joined_df.selectExpr("row.*", *_LEVELS, "number - first AS slot")


def write_shards(
    df: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by region, rack and shard, each file sorted by slot."""
    sharded_df = assign_shards(df, layout, key)
    sharded_df.sortWithinPartitions(*_PLACEMENT_COLUMNS).write.parquet(
        path, partitionBy=list(_LEVELS)
    )


def _build_subtrees(shards: Sequence[Shard], level: int) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[str(shard[level])].append(shard)
    return [
        {
            "name": name,
            "weight": _subtree_weight(node_shards),
            "children": (
                _build_subtrees(node_shards, level + 1)
                if level + 1 < len(_LEVELS)
                else None
            ),
        }
        for name, node_shards in sorted(shards_by_node.items())
    ]


def _subtree_weight(shards: Sequence[Shard]) -> float:
    established_shards = [shard for shard in shards if not shard.joining]
    return math.fsum(shard.weight for shard in established_shards or shards)


def _select_rendezvous_node(nodes: Column, key: Column, level: int) -> Column:
    def score_node(node: Column, index: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key.cast("string"), lit(level), node["name"]), 12
        )
        score = -log((hash_bits + 0.5) / 2**52) / node.weight
        return struct(score.alias("time"), index.alias("index"))

    return nodes[array_min(transform(nodes, score_node))["index"]]
