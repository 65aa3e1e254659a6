import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gramfold.llm import queries, shared_spans, substring_dedup
from gramfold.llm.chaining import (
    EDIT_PENALTY,
    GAP_PENALTY,
    Match,
    align_chain,
    chain_matches,
)
from gramfold.llm.substring_dedup import remove_repeated_passages
from gramfold.scale import scratch
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_random_text,
    make_random_words,
    table,
    tokenize_words,
)

STARTS = st.integers(0, 150)


def gap_cost(a, b):
    return GAP_PENALTY * (b.start - a.end + b.source_start - a.source_end)


@settings(deadline=None)
@given(st.lists(st.tuples(STARTS, STARTS, st.integers(1, 15)), min_size=1))
def test_first_chain_matches_quadratic_search_optimum(triples):
    matches = sorted(Match(a, a + size, b, b + size) for a, b, size in triples)
    scores = []
    for match in matches:
        gains = [
            score - gap_cost(previous, match)
            for previous, score in zip(matches, scores)
            if previous.end <= match.start and previous.source_end <= match.source_start
        ]
        scores.append(match.length + max([0, *gains]))
    chains = chain_matches(matches)
    costs = itertools.starmap(gap_cost, itertools.pairwise(chains[0]))
    assert sum(match.length for match in chains[0]) - sum(costs) == pytest.approx(
        max(scores)
    )
    assert sorted(itertools.chain(*chains)) == matches


def test_alignment_counts_substitution_deletion_and_insertion():
    source = list(range(100))
    words = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        *source[51:70],
        -4,
        *source[70:90],
        -5,
    ]
    aligned = align_chain(
        words, source, [Match(27, 35, 35, 43)], max_gap=30, min_identity=0.75
    )
    assert aligned == [Match(2, 82, 10, 90, 3)]


def cut(spark, texts):
    docs = table(spark, list(enumerate(texts)))
    return remove_repeated_passages(docs).orderBy("doc_id").collect()


def test_removes_exact_and_fuzzy_duplicates_and_keeps_first_occurrence(spark):
    passage = make_random_words(1, 150)
    edited = [
        "other" if n % 25 == 12 else word.upper() for n, word in enumerate(passage)
    ]
    variants = [
        passage,
        passage[20:70],
        passage[20:69],
        edited,
        [*passage[:40], *make_random_words(2, 15), *passage[40:80]],
        [*passage[90:], *passage[:60]],
        [*passage[:60], *make_random_words(3, 100), *passage[60:]],
        make_random_words(4, 60) * 2,
    ]
    rows = cut(
        spark, [f"é{n}\n{' '.join(words)} end{n}" for n, words in enumerate(variants)]
    )
    assert [row.n_removed_words for row in rows] == [0, 50, 0, 150, 95, 120, 150, 0]
    assert rows[1].text == "é1\n end1"
    size = len(" ".join(variants[1]))
    assert [tuple(p) for p in rows[1].passages] == [(3, 3 + size, 1, 50, 0, 21, 1.0)]
    assert rows[3].passages[0].identity == 1 - 6 / 150
    assert make_random_text(3, 100) in rows[6].text


def test_detects_duplicate_when_earlier_documents_contain_parts_of_it(spark):
    texts = []
    for seed in range(20):
        passage = make_random_words(seed, 70)
        texts += [
            " ".join(words) for words in (passage[:28], passage[42:], passage, passage)
        ]
    assert [row.n_removed_words for row in cut(spark, texts)] == [0, 0, 0, 70] * 20


def test_deduplicates_frequent_passages_and_periodic_text(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_REQUESTS_PER_SLICE", 16)
    shared = [
        f"{make_random_text(n, 20)} {make_random_text(999, 55)} end{n}"
        for n in range(200)
    ]
    periodic = [
        " ".join(make_random_words(500 + n, n) * (600 // n)) for n in (1, 3, 20, 100)
    ]
    rows = cut(spark, shared + periodic + periodic)
    assert [row.n_removed_words for row in rows] == [
        0,
        *[55] * 199,
        *[0] * 4,
        *[600] * 4,
    ]
    assert {p.source_id for row in rows[:200] for p in row.passages} == {0}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_covers_all_exact_duplicates_without_false_positives(spark, medium_dir):
    docs = helpers.read_rows(medium_dir, "documents", "doc_id", "text")
    words_by_doc = {doc_id: tokenize_words(text) for doc_id, text in docs}
    first_seen, passages = {}, []
    for row in queries.substring_dedup(spark, medium_dir).orderBy("doc_id").collect():
        words = words_by_doc[row.doc_id]
        covered = {p.first_word + n for p in row.passages for n in range(p.n_words)}
        assert tokenize_words(row.text) == [
            word for n, word in enumerate(words) if n not in covered
        ]
        assert row.n_removed_words == len(covered)
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(
                    hash(tuple(words[start : start + 50])), row.doc_id
                )
                < row.doc_id
            ):
                assert covered.issuperset(range(start, start + 50))
        passages += [(words[p.first_word :][: p.n_words], p) for p in row.passages]
    for removed, passage in random.Random(1).sample(
        [p for p in passages if len(p[0]) < 300], 30
    ):
        source = words_by_doc[passage.source_id][passage.source_first_word :][
            : len(removed)
        ]
        assert edit_distance(removed, source) <= 2.7 * (1 - passage.identity) * len(
            removed
        )


def test_handles_edge_cases_and_conflicting_columns(spark):
    later_docs = [(20, f"{make_random_text(8, 70)} é")] * 2 + [
        (21, make_random_text(10, 70)),
        (21, None),
    ]
    later_docs += [(22, make_random_text(11, 70)), (23, make_random_text(6, 40_000))]
    result = remove_repeated_passages(
        helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS + later_docs))
    )
    expected = [
        *EDGE_CASE_TEXTS,
        (20, " é"),
        (20, " é"),
        (21, ""),
        (21, None),
        later_docs[4],
        (23, ""),
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
    helpers.assert_keeps_columns(result, replaced=["passages"])


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    docs, expected = [], {}
    for case in range(24):
        passage = make_random_words(case, 50 + case)
        halves = [passage[:45], passage[-45:]]
        windows = [passage[start : start + 30] for start in range(0, len(passage), 10)]
        fragments = (halves, windows, [passage[1:49]])[case % 3]
        for doc_id, words in enumerate(
            [*fragments, passage, passage], 100 * (case + 1)
        ):
            prefix, suffix = (
                make_random_words(factor * doc_id + 1, 40) for factor in (10**3, 10**7)
            )
            docs.append((doc_id, " ".join(prefix + words + suffix)))
        expected[doc_id] = (prefix + suffix, [doc_id - 1])
    rows = (
        remove_repeated_passages(table(spark, docs))
        .filter("n_removed_words > 0")
        .collect()
    )
    actual = {
        row.doc_id: (row.text.split(), [p.source_id for p in row.passages])
        for row in rows
    }
    assert actual.keys() == expected.keys()
    assert actual == expected


def test_removes_all_exact_duplicates_from_mixed_fragments_and_single_word_runs(spark):
    rng = random.Random(7)
    fragments = [make_random_words(seed, rng.randint(15, 45)) for seed in range(6)]
    fragments += [["again"] * length for length in (20, 55, 130)] + [
        ["to", "and", "fro"] * 25
    ]
    texts = [sum(rng.choices(fragments, k=rng.randint(1, 6)), []) for _ in range(150)]
    docs = table(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    seen = set()
    for row, words in zip(sorted(remove_repeated_passages(docs).collect()), texts):
        windows = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        repeated = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        assert repeated <= {
            p.first_word + n for p in row.passages for n in range(p.n_words)
        }
        seen.update(windows)


def best_local_alignment(words, source):
    """Return the word range of the best alignment by full Smith-Waterman, shortest on ties."""
    best = (0, 0, 0)
    row = [(0, 0)] * (len(source) + 1)
    for i, word in enumerate(words, 1):
        prev_row, row = row, [(0, i)]
        for j, source_word in enumerate(source):
            diagonal = (
                prev_row[j][0] + 1 - EDIT_PENALTY * (word != source_word),
                prev_row[j][1],
            )
            score, start = max(prev_row[j + 1], row[j])
            row.append(max((0, i), diagonal, (score + 0.5 - EDIT_PENALTY, start)))
            best = max(best, (*row[-1], -i))
    return range(best[1], -best[2])


def make_edited_pairs(count):
    """Yield synthetic passages of 50-100 words, each with a copy that has 5-20% of words edited."""
    rng = random.Random(3)
    for case in range(count):
        passage = make_random_words(case, rng.randint(50, 100))
        copy = [[word] for word in passage]
        for n in rng.sample(range(len(passage)), len(passage) * (1 + case % 4) // 20):
            copy[n] = rng.choice(
                [[], [f"new{case}.{n}"], [passage[n], f"new{case}.{n}"]]
            )
        yield passage, sum(copy, [])


def removed_word_positions(row):
    return {p.first_word + n for p in row.passages for n in range(p.n_words)}


def test_removes_all_fuzzy_duplicates_found_by_brute_force(spark):
    pairs = list(make_edited_pairs(200))
    rows = cut(spark, [" ".join(words) for pair in pairs for words in pair])
    best_spans = [best_local_alignment(copy, passage) for passage, copy in pairs]
    eligible = [
        (span, row) for span, row in zip(best_spans, rows[1::2]) if len(span) >= 50
    ]
    assert len(eligible) > 150
    assert sum(
        removed_word_positions(row).issuperset(span) for span, row in eligible
    ) == len(eligible)
    assert not any(row.passages for row in rows[::2])


def test_detects_duplicates_with_evenly_spaced_edits(spark):
    texts = []
    for case, step in enumerate([5, 6, 10] * 10):
        passage = make_random_words(case, 59)
        # The edits are synthetic.
        texts += [
            passage,
            [word if n % step else "other" for n, word in enumerate(passage, 1)],
        ]
    assert [row.n_removed_words for row in cut(spark, map(" ".join, texts))] == [
        0,
        59,
    ] * 30


def test_earlier_fragments_do_not_mask_fuzzy_duplicate(spark):
    texts, expected = [], {}
    for case, size in enumerate([70, 70, 70, 400] * 3):
        passage = make_random_words(case, size)
        halves = [passage[:45], passage[-45:]]
        windows = [passage[start : start + 30] for start in range(0, size, 10)]
        middles = (make_random_words(99 * case + n + 50, 26) for n in range(9))
        shared_ends = [passage[:22] + middle + passage[48:] for middle in middles]
        texts += (halves, windows, halves + shared_ends, windows)[case % 4]
        # The edits are synthetic.
        texts += [
            passage,
            ["other" if n % 40 == 34 else word for n, word in enumerate(passage)],
        ]
        expected[len(texts) - 1] = (size, {len(texts) - 2})
    rows = [row for row in cut(spark, map(" ".join, texts)) if row.passages]
    actual = {
        r.doc_id: (r.n_removed_words, {p.source_id for p in r.passages}) for r in rows
    }
    assert actual == expected


def test_spurious_matches_are_not_materialized_and_one_scratch_table_remains(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    row_counts = []
    save_table = scratch.save_table

    def save_and_count(df, path):
        saved_df = save_table(df, path)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "save_table", save_and_count)
    phrases = [make_random_text(seed, 4) for seed in range(3000)] * 2
    rng.shuffle(phrases)
    rows = cut(spark, map(" ".join, itertools.batched(phrases, 30)))
    assert not any(row.passages for row in rows)
    assert max(row_counts) < len(phrases)
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_finds_spans_across_chunks_and_limits_slices_for_skewed_pair(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_spans, "_LEAST_SHARE", 5000)
    block_specs = [(0, 4, 1 << 16), (30, 34, 2 << 16), (60, 64, 3 << 16)]
    blocks = [(n, n, *spec, n > 0, 0) for n in range(2500) for spec in block_specs]
    (row,) = shared_spans.pack_blocks(blocks, apart=110)
    packed = table(
        spark, [(row["packed"], row["size"], row["n_spans"])], shared_spans.BLOCKS
    )
    spans = shared_spans.find_shared_spans(
        packed, 0, shortest=20, min_words=50, reach=80
    )
    assert_same_rows(
        spans.drop("pair"), [(n, 0, 4, 60, 64, int(n > 0), 16) for n in range(2500)]
    )
