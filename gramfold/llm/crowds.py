"""Prune candidates from oversized MinHash buckets without pairwise comparisons.

Short pages that share long boilerplate collide on entire bands, even if they are not near
duplicates. A private shingle, one that occurs in only one component, cannot contribute to an edge
between components. Counting private shingles therefore gives an upper bound on a member's
similarity to all the others at once, with no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm.batches import to_list_array, map_chunks, sizes_to_offsets
from gramfold.llm.id_filter import prefilter_by_key
from gramfold.llm.minhash import SimilarityConfig, shingle_sets
from gramfold.llm.tables import store
from gramfold.scale.joins import lookup_join

_SHINGLE_SETS_SCHEMA = "node bigint, component bigint, shingles array<bigint>"


def filter_linkable_members(
    entries: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep ``(bucket, node, component)`` entries that may match another component in the bucket.

    An intersection contains at most the node's ``shared`` shingles, and a union at least all of its
    shingles plus the other node's private ones. Adds ``hub``, the bucket's node with the fewest
    private shingles and so the likeliest match, and ``count``, an upper bound on the bucket size.
    """
    candidates = _count_shared_shingles(entries, texts, config.shingle_words)
    candidates = store(
        candidates.filter(f"100 * shared >= {config.percent} * size"), "crowd"
    )
    members = lookup_join(entries, candidates, ["node"], "inner")
    agg_exprs = aliased_exprs(
        hub="min(struct(size - shared AS private, node))", count="count(*)"
    )
    hubs = store(members.groupBy("bucket").agg(*agg_exprs), "buckets")
    linkable = (
        lookup_join(members, hubs, ["bucket"], "inner", keys_from=entries)
        .filter(f"100 * shared >= {config.percent} * (size + hub.private)")
        .selectExpr("bucket", "node", "component", "hub.node AS hub", "count")
    )
    return store(linkable, "entries")


def _count_shared_shingles(
    entries: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Count each node's total shingles (``size``) and those ``shared`` with another component."""
    nodes = store(entries.select("node", "component").distinct(), "crowd")
    node_texts = lookup_join(
        prefilter_by_key(texts, nodes, "node"), nodes, ["node"], "inner"
    )
    node_texts = node_texts.select("text", "node", "component")
    node_shingles = map_chunks(
        node_texts,
        lambda *columns: _build_shingle_columns(*columns, shingle_words),
        _SHINGLE_SETS_SCHEMA,
    )
    exploded = store(node_shingles, "shingles").selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_flags = exploded.groupBy("shingle").agg(
        *aliased_exprs(several="min(component) < max(component)")
    )
    shared = store(shared_flags.filter("several").select("shingle"), "shingles")
    prefiltered = prefilter_by_key(exploded, shared, "shingle")
    matched = lookup_join(
        prefiltered, shared, ["shingle"], "left_semi", keys_from=exploded
    )
    return matched.groupBy("node", "size").agg(*aliased_exprs(shared="count(*)"))


def _build_shingle_columns(
    texts: pa.Array, nodes: pa.Array, components: pa.Array, shingle_words: int
) -> dict:
    shingles_by_text = shingle_sets(texts, shingle_words)
    offsets = sizes_to_offsets(np.fromiter(map(len, shingles_by_text), np.int64))
    shingles = to_list_array(offsets, np.concatenate(shingles_by_text).view(np.int64))
    return {"node": nodes, "component": components, "shingles": shingles}
