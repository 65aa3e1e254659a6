"""Distributional word similarity: a top-k Jaccard join on sets of predecessors (tokens).

Comparing all words that share a token is quadratic, because a few words precede nearly
everything. Two passes avoid that:

1. Each word is compared with a few seed candidates. This sets its threshold (``bar``): the
   similarity needed to improve on its current neighbours. Duplicate sets are resolved here.
2. Prefix filtering (Xiao, Wang, Lin and Yu, 2008) finds every candidate that meets the threshold.
   With tokens sorted by ascending frequency, similar sets must have overlapping prefixes. The most
   frequent tokens come last in every set, so they are never probed. Buckets that are still hot are
   split recursively by the next shared token. This keeps the number of candidate pairs roughly
   linear in the vocabulary size, with no false negatives.
"""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from gramfold.functions.aggregates import aliased_exprs
from gramfold.operators.word_graph import build_word_edges
from gramfold.scale.joins import lookup_all, lookup_join, with_group_aggregates
from gramfold.scale.ordering import running_sum, top_k
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import repartition_small_input, materialize_unless_small

# Number of a word's most frequent tokens used to find seed candidates.
_SEED_TOKENS = 4

# Approximate chunk sizes for token sets and posting lists.
_TOKENS_PER_PIECE = 2048
_WORDS_PER_PIECE = 512

# A bucket is split when its pair count exceeds the rows the split generates by this factor, up to
# a depth of _MAX_DEPTH shared tokens. Beyond that, its words are compared in chunks.
_PAIRS_PER_SPLIT_ROW = 4
_MAX_DEPTH = 8

# Length of a parity signature in 64-bit integers. Each token flips one bit.
_PARITY_WORDS = 4

_PAIR = ["id", "size", "other_id", "other_size"]


def find_similar_words(
    corpus: DataFrame,
    k: int = 5,
    min_similarity: float = 0.2,
    min_predecessors: int = 5,
    guarantee: float = 0.9,
) -> DataFrame:
    """Return up to ``k`` rows ``(word, neighbour, similarity)`` per word, with exact similarities.

    A word's n-th neighbour is at least ``guarantee`` times as similar as its true n-th nearest.
    A ``guarantee`` of 1 gives the exact result, at the cost of searching through ties.
    """
    edges = build_word_edges(corpus).selectExpr(
        "target AS word", "xxhash64(source) AS token"
    )
    edges = materialize(edges, "edges")
    words = edges.groupBy("word").agg(*aliased_exprs(size="count(*)"))
    words = words.filter(f"size >= {int(min_predecessors)}")
    words = materialize(
        words.selectExpr("*", "monotonically_increasing_id() AS id"), "words"
    )
    postings = materialize(_build_postings(edges, words), "postings")
    min_threshold = f"{float(min_similarity)}D"

    def rank_neighbours(pairs: DataFrame) -> DataFrame:
        similar = _similarities(pairs, postings).filter(
            f"similarity >= {min_threshold}"
        )
        return top_k(similar, ["id"], [desc("similarity"), "other_id"], k)

    def prefix_filter_sql(bar: str) -> str:
        min_other_size = f"greatest({int(min_predecessors)}, {bar} * size)"
        return f"remaining >= {_prefix_end_sql(_min_overlap_sql(bar, min_other_size))}"

    seeds = materialize(rank_neighbours(_find_initial_candidates(postings, k)), "seeds")
    kth_seeds = seeds.filter(f"rank = {int(k)}")
    thresholds = kth_seeds.selectExpr("id", f"similarity / {float(guarantee)}D AS bar")
    bounds = (
        _build_parity_signatures(postings)
        .join(thresholds, "id", "left")
        .fillna({"bar": float(min_similarity)})
    )
    prefix_index = lookup_join(
        postings.filter(prefix_filter_sql(min_threshold)),
        materialize(bounds, "limits"),
        ["id"],
    )
    prefix_index = materialize_unless_small(prefix_index, "prefixes")
    is_probe = f"{prefix_filter_sql('bar')} AND n_shared / size >= bar"
    prefix_index, split_members = _split_hot_buckets(
        prefix_index, postings, is_probe, min_threshold
    )
    candidates = _find_candidate_pairs(prefix_index.filter(is_probe), prefix_index)
    if split_members is not None:
        # Splitting a bucket separates words that share no further token. This is safe because
        # the smallest sets in that bucket are at least as similar to each of them.
        candidates = candidates.union(
            _pair_with_smallest_sets(split_members, "token", k)
        )
    neighbours = materialize(
        rank_neighbours(candidates.union(seeds.selectExpr(*_PAIR))), "neighbours"
    )
    return lookup_all(
        neighbours,
        (words.selectExpr("id", "word"), ["id"]),
        (words.selectExpr("id AS other_id", "word AS neighbour"), ["other_id"]),
    ).selectExpr("word", "neighbour", "similarity")


def _build_postings(edges: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``(id, size, token, remaining)`` for each token a word shares with another word.

    ``remaining`` is the token's 1-based rank within the word's set, by descending frequency.
    """
    postings = materialize_unless_small(
        lookup_join(edges, words, ["word"], "inner").drop("word"), "held"
    )
    shared = with_group_aggregates(
        postings, postings, (["token"], {"holders": "count(*)"})
    ).filter("holders > 1")
    by_frequency = [desc("holders"), "token"]
    with_ones = shared.selectExpr("*", "1L AS one")
    ranked = running_sum(with_ones, ["id"], by_frequency, "one", "remaining")
    return ranked.selectExpr("id", "size", "token", "remaining")


def _build_parity_signatures(postings: DataFrame) -> DataFrame:
    """Return ``(id, n_shared, parity)``, a fixed-size signature of each word's shared tokens."""
    xor_exprs = (
        f"bit_xor(if(pmod(token DIV 64, {_PARITY_WORDS}) = {i}, shiftleft(1L, int(token & 63)), 0))"
        for i in range(_PARITY_WORDS)
    )
    signature_aggs = aliased_exprs(
        n_shared="count(*)", parity=f"array({', '.join(xor_exprs)})"
    )
    return postings.groupBy("id").agg(*signature_aggs)


def _min_overlap_sql(bar: str, other_size: str) -> str:
    """Return SQL for the overlap needed to reach similarity ``bar`` with a set of ``other_size``."""
    return f"ceil({bar} / (1 + {bar}) * (size + {other_size}) - 1e-6)"


def _prefix_end_sql(min_overlap: str) -> str:
    """Return SQL for the lowest ``remaining`` included in the prefix, given ``min_overlap``.

    Ending at ``min_overlap`` guarantees one prefix match for every similar pair. Extending by a
    quarter guarantees that many more, which filters out chance matches between large sets. The
    extension is capped so that a similar pair cannot run out of shared tokens in a split bucket.
    """
    return f"greatest({min_overlap} - {min_overlap} DIV 4, least({min_overlap}, {_MAX_DEPTH}))"


def _find_initial_candidates(postings: DataFrame, k: int) -> DataFrame:
    """Pair each word with the smallest sets sharing several of its top tokens, or all its tokens."""
    ranks = range(1, _SEED_TOKENS + 1)
    top_tokens = {
        f"t{rank}": f"max(if(remaining = {rank}, token, NULL))" for rank in ranks
    }
    signatures = [
        f"if(t{subset[-1]} IS NULL, NULL, xxhash64({', '.join(f't{rank}' for rank in subset)}))"
        for length in ranks[1:]
        for subset in itertools.combinations(ranks, length)
    ]
    word_signatures = (
        postings.groupBy("id", "size")
        .agg(*aliased_exprs(whole="bit_xor(token)", **top_tokens))
        .selectExpr(
            "id", "size", f"explode(array(whole, {', '.join(signatures)})) AS signature"
        )
        .filter("signature IS NOT NULL")
    )
    return _pair_with_smallest_sets(
        materialize_unless_small(word_signatures, "signatures"), "signature", k
    )


def _pair_with_smallest_sets(members: DataFrame, group_col: str, k: int) -> DataFrame:
    """Pair each word with the ``k`` smallest other sets in its group."""
    smallest = top_k(members, [group_col], ["size", "id"], k + 1)
    candidates = smallest.selectExpr(group_col, "id AS other_id", "size AS other_size")
    return lookup_join(members, candidates, [group_col], "inner").selectExpr(*_PAIR)


def _split_hot_buckets(
    listed: DataFrame, postings: DataFrame, is_probe: str, min_threshold: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split the hot buckets of the prefix index ``listed`` into sub-buckets.

    Returns the updated index and the members of split buckets that could reach ``min_threshold``
    on the bucket's tokens alone (None if there are no hot buckets).

    In a sub-bucket, ``token`` is a hash of several shared tokens, and ``remaining`` counts those
    tokens plus the word's tokens after the last of them. A split is discarded if it does not reduce
    the pair count, which happens when the words are in fact similar.
    """
    pair_count = f"count(*) * CAST(count_if({is_probe}) AS DOUBLE)"
    next_tokens = postings.selectExpr("id", "remaining AS place", "token AS next_token")
    min_overlap = _min_overlap_sql(min_threshold, "least_size")
    n_steps = f"least(place - 1, remaining + 1 - {_prefix_end_sql(min_overlap)})"
    position_updates = {
        "place": expr("place - step"),
        "remaining": expr("remaining - step + 1"),
    }
    entries = listed.selectExpr("*", "remaining AS place")
    finalized = []
    split_members = []
    for depth in range(1, _MAX_DEPTH):
        bucket_aggs = aliased_exprs(
            pairs=pair_count, least_size="min(size)", split_rows="sum(place)"
        )
        hot = entries.groupBy("token").agg(*bucket_aggs)
        hot = materialize(
            hot.filter(f"pairs > {_PAIRS_PER_SPLIT_ROW} * split_rows"), "buckets"
        )
        if hot.isEmpty():
            break
        exploded = (
            lookup_join(entries, hot, ["token"], "inner")
            .filter(f"{n_steps} > 0")
            .selectExpr(
                "*", f"explode(sequence(1, {n_steps})) AS step", "token AS parent"
            )
            .withColumns(position_updates)
        )
        children = exploded.join(next_tokens, ["id", "place"])
        children = children.withColumn("token", xxhash64("parent", "next_token"))
        children = materialize(children.select(*entries.columns, "parent"), "prefixes")
        split_costs = children.groupBy("parent", "token").agg(
            *aliased_exprs(pairs=pair_count)
        )
        split_costs = split_costs.groupBy(*aliased_exprs(token="parent")).agg(
            *aliased_exprs(after="sum(pairs)")
        )
        to_split = hot.join(split_costs, "token", "left").filter(
            "coalesce(after, 0) < pairs"
        )
        to_split = materialize(to_split.select("token", "least_size"), "buckets")
        finalized.append(lookup_join(entries, to_split, ["token"], "left_anti"))
        members = lookup_join(entries, to_split, ["token"], "inner")
        split_members.append(
            members.filter(f"{min_overlap} <= {depth}").select("token", "id", "size")
        )
        parents = to_split.selectExpr("token AS parent")
        entries = lookup_join(children, parents, ["parent"], "left_semi").drop("parent")
    if not finalized:
        return listed, None
    parts = [entries, *finalized], split_members
    return tuple(
        materialize(functools.reduce(DataFrame.unionByName, p), "prefixes")
        for p in parts
    )


def _meetings(probes: DataFrame, listed: DataFrame) -> DataFrame:
    """Join each probe to the words in its bucket of the prefix index ``listed``.

    Posting lists are banded by set size, so bands that cannot match are pruned before the join.
    Large bands are salted to spread a hot token across tasks.
    """
    band_keys = ["token", "band"]
    listed = listed.selectExpr("*", "CAST(2 * log2(size) AS INT) AS band")
    bands = listed.groupBy(*band_keys).agg(
        *aliased_exprs(
            least_size="min(size)",
            most_remaining="max(remaining)",
            pieces=f"ceil(count(*) / {_WORDS_PER_PIECE})",
        )
    )
    salted_index = lookup_join(
        listed, bands.filter("pieces > 1"), band_keys
    ).selectExpr(
        *band_keys,
        "pmod(xxhash64(id), coalesce(pieces, 1)) AS piece",
        *(
            f"{c} AS other_{c}"
            for c in ("id", "size", "remaining", "n_shared", "parity")
        ),
    )
    min_overlap = _min_overlap_sql("bar", "least_size")
    return (
        lookup_join(repartition_small_input(probes), bands, ["token"], "inner")
        .filter(f"n_shared >= {min_overlap}")
        .filter(f"least(remaining, most_remaining) >= {_prefix_end_sql(min_overlap)}")
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .join(salted_index.hint("merge"), [*band_keys, "piece"])
    )


def _find_candidate_pairs(probes: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the pairs whose overlap bounds allow them to reach the probe's threshold ``bar``."""
    # The Hamming distance between parity signatures is a lower bound on the symmetric difference.
    bit_diffs = (
        f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(_PARITY_WORDS)
    )
    max_overlap = f"(n_shared + other_n_shared - ({' + '.join(bit_diffs)})) / 2"
    return (
        _meetings(probes, listed)
        .selectExpr("*", f"{_min_overlap_sql('bar', 'other_size')} AS needed")
        .filter(f"least(remaining, other_remaining) >= {_prefix_end_sql('needed')}")
        .filter(f"least(n_shared, other_n_shared, {max_overlap}) >= needed")
        .groupBy(*_PAIR, "needed")
        .count()
        .filter(f"count > needed - {_prefix_end_sql('needed')}")
        .selectExpr(*_PAIR)
    )


def _similarities(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each pair of distinct words, in both directions.

    Each set is partitioned by token into a power-of-two number of chunks, so the chunks of any two
    sets align.
    """

    def chunk_count_sql(size: str) -> str:
        return f"shiftleft(1, CAST(greatest(ceil(log2({size} / {_TOKENS_PER_PIECE})), 0) AS INT))"

    n_chunks = chunk_count_sql("size")
    other_n_chunks = chunk_count_sql("other_size")
    sets = postings.groupBy("id", *aliased_exprs(piece=f"pmod(token, {n_chunks})"))
    sets = materialize_unless_small(
        sets.agg(*aliased_exprs(tokens="collect_list(token)")), "sets"
    )
    swapped = [*_PAIR[2:], *_PAIR[:2]]
    distinct_pairs = (
        pairs.filter("id != other_id")
        .selectExpr(
            *(f"if(id < other_id, {a}, {b}) AS {a}" for a, b in zip(_PAIR, swapped))
        )
        .distinct()
    )
    chunk_pairs = (
        repartition_small_input(materialize(distinct_pairs, "candidates"))
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest({n_chunks}, {other_n_chunks}) - 1)) AS part",
        )
        .selectExpr(
            *_PAIR,
            f"part % {n_chunks} AS piece",
            f"part % {other_n_chunks} AS other_piece",
        )
    )
    other_sets = sets.toDF("other_id", "other_piece", "other_tokens")
    overlaps = (
        lookup_all(
            chunk_pairs,
            (sets, ["id", "piece"]),
            (other_sets, ["other_id", "other_piece"]),
        )
        .filter("tokens IS NOT NULL AND other_tokens IS NOT NULL")
        .groupBy(*_PAIR)
        .agg(*aliased_exprs(overlap="sum(size(array_intersect(tokens, other_tokens)))"))
    )
    symmetric_pairs = (
        f"stack(2, {', '.join([*_PAIR, *swapped])}) AS ({', '.join(_PAIR)})"
    )
    return overlaps.selectExpr(
        "overlap / (size + other_size - overlap) AS similarity", symmetric_pairs
    )
