import itertools
import random

import numpy as np
import pytest

from gramfold.llm import minhash, near_dedup, near_pairs
from gramfold.llm.batches import ARROW_BATCH_BYTES_KEY
from gramfold.llm.crowds import filter_linkable_members
from gramfold.llm.minhash import SimilarityConfig
from gramfold.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from gramfold.session import overridden
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, make_random_words, table, tokenize_words


def brute_force(docs):
    shingle_sets = []
    for _, text in docs:
        words = tokenize_words(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(docs)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        shared = len(a & b)
        if (
            shared
            and 100 * shared >= 75 * (len(a) + len(b) - shared)
            and labels[i] != labels[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, component in zip(docs, shingle_sets, labels):
        ids = [
            n
            for (n, _), label in zip(docs, labels)
            if label == component and n is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def make_near_duplicates(count, words, most_edits):
    rng = random.Random(count)
    original = make_random_words(count, words)
    for n in range(count):
        copy = original[:]
        for position in rng.sample(range(words), rng.randint(1, most_edits)):
            copy[position] = f"edit{n}"
        yield " ".join(copy)


def make_overlapping_sets(seed, n_shared, n_unique):
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + 2 * n_unique, np.uint64
    )
    return np.sort(hashes[: n_shared + n_unique]), np.sort(hashes[n_unique:])


def run_sketch_comparisons(n_shared, n_unique, trials):
    pairs = [make_overlapping_sets(seed, n_shared, n_unique) for seed in range(trials)]
    packed = b"".join(
        minhash.odd_sketch(shingles) for side in zip(*pairs) for shingles in side
    )
    return minhash.compare_sketches(
        *np.frombuffer(packed, np.uint64).reshape(2, trials, -1), 75
    )


@pytest.mark.parametrize("own", [1, 3, 20, 150, 3000])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(own):
    estimates, accepted = run_sketch_comparisons(6 * own, own, trials=1000)
    assert accepted.all() and estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert run_sketch_comparisons(5 * own, 2 * own, trials=200)[1].mean() < 0.02


def test_sketch_variance_is_lower_at_high_similarity():
    assert (
        run_sketch_comparisons(9800, 100, trials=200)[0].std()
        < 0.005
        < run_sketch_comparisons(5000, 2500, 200)[0].std()
    )


def test_band_collision_rate_matches_theory():
    keys = [
        minhash.band_keys(list(make_overlapping_sets(seed, 600, 100)), 48, 5)
        for seed in range(500)
    ]
    collisions = np.array([(a == b).sum() for a, b in keys])
    assert collisions.mean() == pytest.approx(48 * 0.75**5, rel=0.05)
    assert collisions.var() == pytest.approx(48 * 0.75**5 * (1 - 0.75**5), rel=0.25)


def test_components_match_brute_force_with_small_blocks(spark, as_if_large):
    chain_words = make_random_words(1, 400)
    boundary_words = make_random_words(2, 44)
    texts = [
        *make_near_duplicates(120, words=100, most_edits=5),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(boundary_words[:stop]) for stop in (44, 34, 26)),
        *["a flood of copies"] * 20,
    ]
    random.Random(4).shuffle(texts)
    docs = [*EDGE_CASE_TEXTS, *enumerate(texts, 100)]
    assert_same_rows(
        mark_near_duplicates(table(spark, docs), block_nodes=3), brute_force(docs)
    )


def test_second_pass_finds_all_edges_missed_by_first_pass(spark, monkeypatch):
    own_blocks = near_pairs.own_blocks
    monkeypatch.setattr(near_dedup, "TASK_LINKS", 5)
    monkeypatch.setattr(
        near_pairs, "own_blocks", lambda *args: own_blocks(*args).limit(0)
    )
    docs = list(enumerate(make_near_duplicates(60, words=100, most_edits=5)))
    with overridden(spark, {ARROW_BATCH_BYTES_KEY: "30000"}):
        assert_same_rows(
            mark_near_duplicates(table(spark, docs), block_nodes=4), brute_force(docs)
        )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts, confirmed = [], near_pairs.confirmed

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_pairs, "confirmed", record_pair_count)
    docs = table(
        spark, list(enumerate(make_near_duplicates(2000, words=200, most_edits=2)))
    )
    assert mark_near_duplicates(docs).filter("kept").count() == 1
    assert sum(pair_counts) < 2000 * SimilarityConfig().bands


def make_boilerplate_docs(unique_lengths):
    boilerplate = helpers.make_random_text(0, 94)
    return [
        (n, f"{boilerplate} {helpers.make_random_text(n, length)}")
        for n, length in enumerate(unique_lengths, 1)
    ]


def test_unique_shingle_filter_prunes_only_members_below_threshold(spark):
    # The boilerplate has 90 shingles, so two pages match with at most 30 unique shingles combined.
    pages = make_boilerplate_docs([10, 20, 21, 15, 15, 16, 16, 31])
    texts = table(spark, pages, "node long, text string")
    buckets = {1: [1, 2, 3], 2: [4, 5, 6], 3: [6, 7, 8]}
    rows = [(bucket, node, node) for bucket, nodes in buckets.items() for node in nodes]
    entries = table(spark, rows, "bucket long, node long, component long")
    linkable = filter_linkable_members(entries, texts, SimilarityConfig()).select(
        "bucket", "node", "hub"
    )
    assert_same_rows(linkable, [(1, 1, 1), (1, 2, 1), (2, 4, 4), (2, 5, 4)])


def test_prunes_large_boilerplate_buckets_without_losing_edges(spark, monkeypatch):
    block_pair_counts = []
    undecided_buckets = near_pairs.undecided_buckets

    def record_block_pair_count(*args):
        buckets = undecided_buckets(*args)
        block_pair_counts.append(
            buckets.selectExpr("sum(stray_blocks * stray_blocks)").first()[0] or 0
        )
        return buckets

    monkeypatch.setattr(near_pairs, "undecided_buckets", record_block_pair_count)
    docs = make_boilerplate_docs([4, *[17 + n % 20 for n in range(400)]])
    docs += [(1000 + doc_id, f"{text} again") for doc_id, text in docs[::3]]
    assert_same_rows(
        mark_near_duplicates(table(spark, docs), block_nodes=2), brute_force(docs)
    )
    before, after = block_pair_counts
    assert after < before / 10


def test_keeps_one_row_per_cluster_and_preserves_conflicting_columns(spark):
    deduplicated = drop_near_duplicates(
        helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    )
    dropped = {(None, helpers.make_random_text(9, 70)), (2**63 - 1, "THE  LOWEST\nID")}
    assert_same_rows(
        deduplicated.select("doc_id", "text"), set(EDGE_CASE_TEXTS) - dropped
    )
    helpers.assert_keeps_columns(deduplicated)
