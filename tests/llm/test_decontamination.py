import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gramfold.llm.decontamination import drop_contaminated, find_contamination
from gramfold.llm.fm_index import FmIndex, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, make_random_text, table, tokenize_words

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS = st.sampled_from([1, 2, 5, 70_000])
PHRASES = st.lists(SYMBOLS | st.integers(0, 6), min_size=1, max_size=4)


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=40), st.integers(1, 5))
def test_suffix_array_is_sorted(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=70), PHRASES)
def test_fm_index_locates_all_occurrences(symbols, phrase):
    text = symbols * 3
    index = FmIndex(np.array(text, np.int32))
    _, starts, stops = index.search(np.array([phrase]))
    offsets = index.locate(np.arange(starts[0], stops[0])) if len(starts) else []
    assert sorted(offsets) == [
        i for i in range(len(text)) if text[i : i + len(phrase)] == phrase
    ]


def brute_force(docs, items):
    for doc_id, text in docs:
        words = tokenize_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = tokenize_words(item_text, WORD_PATTERN)
            size = min(len(item_words), 10)
            windows = {
                tuple(item_words[i : i + size])
                for i in range(len(item_words) - size + 1)
            }
            for start in range(len(words) if size else 0):
                if tuple(words[start : start + size]) in windows:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_bytes": 400}])
def test_matches_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(3)

    def make_random_phrase(length):
        return "".join(
            rng.choice(["a", "É"]) + rng.choice(" ,\n_") for _ in range(length)
        )

    docs = [
        *EDGE_CASE_TEXTS,
        *((100 + n, make_random_phrase(rng.randrange(30))) for n in range(200)),
    ]
    items = [
        *((n, make_random_phrase(rng.randrange(6, 16))) for n in range(12)),
        (9, "ONE!"),
        (9, "ONE!"),
        (20, None),
        (21, "..."),
        (None, "lowest id"),
        (22, make_random_text(8, 30)),
        (23, make_random_text(6, 40_000)[-200:]),
    ]
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), **sizes
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert_same_rows(result_df.select(columns), brute_force(docs, items))


def test_merges_matches_into_spans_and_removes_them(spark):
    docs_df = table(
        spark, [(1, "é: A b, c d! é (c d) end"), (2, "ends in a"), (3, "b"), (4, None)]
    )
    items_df = table(spark, [(1, "a b c"), (2, "c d")], ITEMS_SCHEMA)
    rows = find_contamination(docs_df.coalesce(1), items_df, window_words=2).collect()
    assert [tuple(span) for span in rows[0].spans] == [(3, 11, 1, 4), (16, 19, 6, 2)]
    assert [row.clean_text for row in rows] == ["é: ! é () end", "ends in a", "b", None]


def test_empty_benchmark_drops_no_documents(spark):
    assert_same_rows(
        drop_contaminated(
            table(spark, EDGE_CASE_TEXTS), table(spark, [], ITEMS_SCHEMA)
        ),
        EDGE_CASE_TEXTS,
    )


def test_handles_conflicting_column_names(spark):
    docs_df = helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    items_df = helpers.with_conflicting_columns(
        table(spark, [(1, "one")], ITEMS_SCHEMA)
    )
    helpers.assert_keeps_columns(
        find_contamination(docs_df, items_df), replaced=["spans", "n_hit"]
    )
    helpers.assert_keeps_columns(drop_contaminated(docs_df, items_df))
