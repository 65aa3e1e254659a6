"""Generate and verify candidate pairs from MinHash buckets, in tasks of bounded size.

Each bucket is split into blocks. A tile is a single block or a pair of blocks whose members are
compared by sketch.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, pmod, xxhash64

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm import minhash
from gramfold.llm.batches import expand_ranges, map_chunks, split_by_size
from gramfold.llm.minhash import SimilarityConfig
from gramfold.llm.tables import store
from gramfold.llm.words import concat_bytes
from gramfold.scale.joins import lookup_join

_PAIRS_AT_ONCE = 1 << 13
_HELD_TEXT_BYTES = 16 << 20


def own_blocks(entries: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles that compare each block with itself. Block assignment is salted by bucket."""
    block = f"pmod(xxhash64(bucket, node), ceil(count / {block_nodes}))"
    return entries.selectExpr(
        "bucket",
        "node",
        "node AS component",
        f"{block} AS block",
        f"array({block}) AS others",
    )


def hub_tiles(entries: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles that compare each bucket's ``hub``, alone in block 0, with all other members."""
    num_blocks = f"ceil(count / {block_nodes})"
    return entries.selectExpr(
        "bucket",
        "node",
        "component",
        f"IF(node = hub, 0, 1 + pmod(xxhash64(bucket, node), {num_blocks})) AS block",
        f"IF(node = hub, sequence(1, {num_blocks}), array(0)) AS others",
    )


def undecided_buckets(entries: DataFrame, block_nodes: int) -> DataFrame:
    """Return the buckets that span more than one component.

    ``main_blocks`` is the number of blocks needed for the bucket's ``largest`` component, and
    ``stray_blocks`` is the number needed for its remaining members.
    """
    layouts = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            *aliased_exprs(
                largest="max_by(component, count)",
                stray_blocks=f"ceil((sum(count) - max(count)) / {block_nodes})",
                main_blocks=f"ceil(max(count) / {block_nodes})",
            )
        )
    )
    return store(layouts.filter("stray_blocks > 0"), "buckets")


def undecided_tiles(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles covering every pair with a member outside its bucket's largest component.

    ``buckets`` comes from ``undecided_buckets``. Members outside the largest component fill the
    first blocks, which are compared with every block.
    """
    node_hash = "xxhash64(bucket, node)"
    return lookup_join(entries, buckets, ["bucket"], "inner").selectExpr(
        "bucket",
        "node",
        "component",
        f"""IF(component = largest, stray_blocks + pmod({node_hash}, main_blocks),
               pmod({node_hash}, stray_blocks)) AS block""",
        "sequence(0, stray_blocks + IF(component = largest, 0, main_blocks) - 1) AS others",
    )


def verified_pairs(
    entries: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    best_only: bool,
) -> DataFrame:
    """Compare each ``block`` with its ``others`` by sketch and return passing pairs ``(a, b)``."""
    members = (
        lookup_join(entries, sketches, ["node"], "inner")
        .withColumn("other", explode("others"))
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "CAST(sign(block - other) AS INT) AS side",
            "bucket",
            "component",
            *sketches.columns,
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side", xxhash64("node", "bucket"))
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from _compare_tiles(batch, similarity.percent, best_only)

    return members.mapInArrow(compare_partition, "a bigint, b bigint").distinct()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _compare_tiles(
    members: pa.RecordBatch, threshold_percent: int, best_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each tile that pass the sketch comparison.

    In a single-block tile, each member is compared with the preceding members. In a two-block tile,
    each member of the second block is compared with the whole first block. Similar nodes share many
    buckets, so a pair is only compared in its first shared band.
    """
    tiles, sides, buckets, components, nodes = (
        column.to_numpy() for column in members.columns[:5]
    )
    sketches, bands = (
        np.frombuffer(concat_bytes(members[name])[0], dtype).reshape(len(members), -1)
        for name, dtype in (("sketch", np.uint64), ("bands", np.int32))
    )
    starts = np.searchsorted(tiles, tiles)
    first_block_sizes = np.bincount(starts[sides < 0], minlength=len(starts))[starts]
    stops = np.where(
        sides == 0, np.arange(len(starts)), starts + (sides > 0) * first_block_sizes
    )
    current_band = (bands == buckets.astype(np.int32)[:, None]).argmax(axis=1)

    for chunk in split_by_size(stops - starts, _PAIRS_AT_ONCE):
        member_indices, candidate_indices = expand_ranges(starts[chunk], stops[chunk])
        pairs = np.stack([member_indices + chunk.start, candidate_indices])
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        first_shared_band = (bands[pairs[0]] == bands[pairs[1]]).argmax(axis=1)
        pairs = pairs[:, first_shared_band == current_band[pairs[0]]]
        estimates, passing = minhash.compare_sketches(
            *sketches[pairs], threshold_percent
        )
        pairs = pairs[:, passing]
        if best_only:
            pairs = pairs[:, np.argsort(-estimates[passing], kind="stable")]
            pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
        yield pa.record_batch(list(np.sort(nodes[pairs], axis=0)), ["a", "b"])


def confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold.

    The ``a`` texts (build side) are hash-partitioned into groups that fit in a task's memory. Each
    ``b`` text (probe side) is sent to the groups containing its candidates, so a text is shuffled
    once per group rather than once per pair.
    """
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_groups = max(parallelism, math.ceil(total_bytes / _HELD_TEXT_BYTES))
    grouped_pairs = pairs.withColumn("group", pmod(xxhash64("a"), num_groups))
    build_side = grouped_pairs.selectExpr("group", "a AS node").distinct()
    probe_side = grouped_pairs.groupBy("group", *aliased_exprs(node="b")).agg(
        *aliased_exprs(partners="collect_list(a)")
    )
    required_nodes = build_side.unionByName(probe_side, allowMissingColumns=True)
    sorted_texts = (
        lookup_join(required_nodes, texts, ["node"], "inner")
        .repartitionById(num_groups, col("group").cast("int"))
        .sortWithinPartitions("group", isnotnull("partners"))
        .select("text", "group", "node", "partners")
    )
    return map_chunks(sorted_texts, _JaccardVerifier(similarity), "a bigint, b bigint")


class _JaccardVerifier:
    """Caches build-side shingle sets one group at a time and checks the probe rows that follow."""

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._group, self._held = None, {}

    def __call__(self, texts: pa.Array, *columns: pa.Array) -> dict:
        edges = {"a": [], "b": []}
        shingle_sets = minhash.shingle_sets(texts, self._similarity.shingle_words)
        for shingles, group, node, candidates in zip(
            shingle_sets, *(column.to_pylist() for column in columns)
        ):
            if group != self._group:
                self._group, self._held = group, {}
            if candidates is None:
                self._held[node] = shingles
            for candidate in candidates or ():
                if minhash.are_similar(
                    self._held[candidate], shingles, self._similarity.percent
                ):
                    edges["a"].append(candidate)
                    edges["b"].append(node)
        return edges
