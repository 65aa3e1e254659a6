"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Texts with identical shingle sets collapse into one node. To avoid expanding an LSH bucket into all
its pairs, candidates are generated in three passes. The first picks one candidate per node and
bucket, which connects most of each near-duplicate cluster. The second prunes members that provably
have no match from buckets that are still oversized, and compares the rest with one hub node. The
last compares nodes that share a bucket but are still in different components. Every pass splits
buckets into bounded blocks, and the result is equivalent to comparing all pairs in each bucket.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, posexplode

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm import minhash, near_pairs
from gramfold.llm.batches import to_list_array, map_chunks
from gramfold.llm.crowds import filter_linkable_members
from gramfold.llm.id_filter import prefilter_by_key
from gramfold.llm.minhash import SimilarityConfig
from gramfold.llm.tables import store
from gramfold.scale.components import connected_components
from gramfold.scale.joins import lookup_all, lookup_join
from gramfold.scale.key_filter import flag_candidate_rows

BLOCK_NODES = 128

# Each sketch is replicated once per block of nodes outside the bucket's largest component.
# Above this many blocks, the replicas cost more than the text's shingles.
CROWD_BLOCKS = 8

# Components are contracted across the cluster down to this many edges, then finished in one task.
TASK_LINKS = 200_000

_SIGNATURE = "doc_id bigint, key string, n_shingles bigint, fingerprint binary, bands array<bigint>"
_SKETCHES = "node bigint, sketch binary, bands binary"

# Surrogate key that handles null or duplicate ids. Only rows with the same id and text share it.
_ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per ``(doc_id, text)`` row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two texts are connected if the Jaccard
    similarity of their shingle sets meets the threshold. ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks rows with that id. Shingles are compared by 64-bit hash.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows with a null id are matched normally and rank last. Duplicate rows get the same result.
    Empty input returns an empty result. Other columns are neither read nor returned.
    """
    return _resolve_duplicates(docs, similarity, block_nodes).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    resolved = _resolve_duplicates(docs, similarity, BLOCK_NODES)
    duplicates = resolved.filter("size > 1").selectExpr(
        "doc_id", "key", "key = first.key AS stays"
    )
    duplicates = store(duplicates.distinct(), "grouped")
    rows = docs.selectExpr("struct(*) AS row", "doc_id", f"{_ROW_KEY} AS key")
    flagged = flag_candidate_rows(rows, duplicates)
    candidates = lookup_join(
        flagged.filter("wanted"), duplicates.drop("doc_id"), ["key"]
    )
    deduplicated = candidates.filter("stays IS NOT FALSE").dropDuplicates(["key"])
    return (
        flagged.filter("NOT wanted").select("row.*").union(deduplicated.select("row.*"))
    )


def _resolve_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's ``key`` with its component's canonical row (``first``) and ``size``."""
    texts = docs.selectExpr("text", "doc_id", f"{_ROW_KEY} AS key")
    signatures = map_chunks(
        texts, lambda *columns: _compute_signatures(*columns, similarity), _SIGNATURE
    )
    # Texts without shingles fall back to the row key, so they only match duplicates of that row.
    fingerprint = coalesce("fingerprint", col("key").cast("binary"))
    node_columns = {"fingerprint": fingerprint, "node": monotonically_increasing_id()}
    signatures = store(signatures.withColumns(node_columns), "signatures")
    representative_expr = "min_by(struct(node, doc_id, key, n_shingles, bands), node)"
    nodes = signatures.groupBy("fingerprint").agg(
        *aliased_exprs(one=representative_expr)
    )
    nodes = store(nodes.select("fingerprint", "one.*"), "nodes")

    labels = _find_components(
        nodes.filter("n_shingles > 0"), texts, similarity, block_nodes
    )
    components = store(
        _with_component(nodes.select("fingerprint", "node"), labels), "components"
    )
    members = signatures.select("fingerprint", "doc_id", "key", "n_shingles")
    members = store(lookup_join(members, components, ["fingerprint"]), "members")
    canonical_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, key))"
    canonical_rows = members.groupBy("component").agg(
        *aliased_exprs(first=canonical_expr, size="count(*)")
    )
    return lookup_join(members, store(canonical_rows, "firsts"), ["component"])


def _compute_signatures(
    texts: pa.Array, ids: pa.Array, keys: pa.Array, similarity: SimilarityConfig
) -> dict:
    shingle_sets = minhash.shingle_sets(texts, similarity.shingle_words)
    bands = minhash.band_keys(shingle_sets, similarity.bands, similarity.band_samples)
    return {
        "doc_id": ids,
        "key": keys,
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        "bands": to_list_array(
            np.arange(len(shingle_sets) + 1) * similarity.bands,
            bands.view(np.int64).ravel(),
        ),
    }


def _compute_sketches(
    texts: pa.Array, nodes: pa.Array, bands: pa.Array, similarity: SimilarityConfig
) -> dict:
    """Compute each candidate's odd sketch and truncate its band keys to their low 32 bits."""
    shingle_sets = minhash.shingle_sets(texts, similarity.shingle_words)
    truncated_bands = (
        bands.flatten().to_numpy().astype(np.int32).reshape(len(shingle_sets), -1)
    )
    return {
        "node": nodes,
        "sketch": [minhash.odd_sketch(shingles) for shingles in shingle_sets],
        "bands": [band_keys.tobytes() for band_keys in truncated_bands],
    }


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node id if it has no label."""
    labelled = lookup_join(df, labels, ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return ``(node, component)`` for every node that shares a bucket with another node."""
    entries = _find_candidate_buckets(nodes)
    candidate_nodes = store(entries.select("node").distinct(), "involved")
    candidates = _fetch_candidate_texts(candidate_nodes, nodes, texts)
    sketches = map_chunks(
        candidates, lambda *columns: _compute_sketches(*columns, similarity), _SKETCHES
    )
    sketches = store(sketches, "sketches")

    def find_edges(tiles: DataFrame, best_only: bool = False) -> DataFrame:
        pairs = store(
            near_pairs.verified_pairs(tiles, sketches, similarity, best_only), "pairs"
        )
        if pairs.isEmpty():
            return pairs
        return store(
            near_pairs.confirmed(pairs, candidates.drop("bands"), similarity), "links"
        )

    def find_unresolved_buckets(
        members: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        labelled = store(
            lookup_join(members.select("bucket", "node"), labels, ["node"]), "entries"
        )
        return labelled, near_pairs.undecided_buckets(labelled, block_nodes)

    initial_edges = find_edges(
        near_pairs.own_blocks(entries, block_nodes), best_only=True
    )
    labels = store(
        _with_component(
            candidate_nodes, connected_components(initial_edges, TASK_LINKS)
        ),
        "labels",
    )
    entries, buckets = find_unresolved_buckets(entries, labels)
    oversized_buckets = buckets.filter(col("stray_blocks") > CROWD_BLOCKS).select(
        "bucket"
    )
    if not oversized_buckets.isEmpty():
        oversized_entries = lookup_join(
            entries, oversized_buckets, ["bucket"], "left_semi"
        )
        oversized_entries = filter_linkable_members(
            oversized_entries, candidates.drop("bands"), similarity
        )
        labels = _merge_components(
            labels, find_edges(near_pairs.hub_tiles(oversized_entries, block_nodes))
        )
        remaining = lookup_join(entries, oversized_buckets, ["bucket"], "left_anti")
        entries, buckets = find_unresolved_buckets(
            remaining.union(oversized_entries.select(remaining.columns)), labels
        )
    return _merge_components(
        labels, find_edges(near_pairs.undecided_tiles(entries, buckets))
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges`` and return the new ``(node, component)`` labels."""
    if edges.isEmpty():
        return labels
    labelled_edges = lookup_all(
        edges, (labels.toDF("a", "one"), ["a"]), (labels.toDF("b", "other"), ["b"])
    )
    component_edges = store(
        labelled_edges.selectExpr("one AS a", "other AS b"), "links"
    )
    component_mapping = connected_components(component_edges, TASK_LINKS)
    merged = _with_component(labels.toDF("member", "node"), component_mapping)
    return store(merged.selectExpr("member AS node", "component"), "labels")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, count)`` for buckets with more than one member.

    Near duplicates collide in many bands, so buckets with identical members are deduplicated,
    keeping the one from the lowest band.
    """
    banded = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    bucket_sizes = store(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    prefiltered = prefilter_by_key(banded, bucket_sizes, "bucket")
    entries = store(
        lookup_join(prefiltered, bucket_sizes, ["bucket"], "inner", keys_from=banded),
        "entries",
    )
    distinct_buckets = (
        entries.groupBy("bucket")
        .agg(
            *aliased_exprs(
                band="min(band)", lowest="min(node)", members="bit_xor(xxhash64(node))"
            )
        )
        .groupBy("lowest", "members")
        .agg(*aliased_exprs(bucket="min_by(bucket, band)"))
    )
    distinct_buckets = store(distinct_buckets.select("bucket"), "buckets")
    return store(
        lookup_join(entries.drop("band"), distinct_buckets, ["bucket"], "left_semi"),
        "entries",
    )


def _fetch_candidate_texts(
    candidate_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch ``(text, node, bands)`` for the candidate nodes with a second scan of the documents."""
    candidates = prefilter_by_key(nodes, candidate_nodes, "node").join(
        candidate_nodes, "node", "left_semi"
    )
    candidates = store(candidates.select("node", "doc_id", "key", "bands"), "involved")
    candidate_texts = lookup_join(
        prefilter_by_key(texts, candidates), candidates.drop("doc_id"), ["key"], "inner"
    )
    return store(
        candidate_texts.dropDuplicates(["key"]).select("text", "node", "bands"), "texts"
    )
