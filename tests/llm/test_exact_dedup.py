import re
from collections import defaultdict

import pytest

from gramfold.llm import exact_dedup
from gramfold.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, table

PREFIX = "p" * 100
ROWS = [
    *EDGE_CASE_TEXTS,
    (20, "a b"),
    (21, "a\t\vb"),
    (22, "a  b"),
    (23, "a b"),
    (24, "A b"),
    (25, PREFIX + "x"),
    (26, PREFIX + "y"),
    (27, " ".join(PREFIX) + "y"),
    *((100 + n, "a flood of copies") for n in range(50)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((sort_key, doc_id))
    for group in groups.values():
        ids = [doc_id for _, doc_id in sorted(group, key=lambda member: member[0])]
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("filter_words", [1, 1 << 21])
def test_matches_brute_force_regardless_of_filter_size(
    spark, as_if_large, filter_words
):
    marked_df = mark_exact_duplicates(table(spark, ROWS), ["doc_id"], filter_words)
    assert_same_rows(marked_df, brute_force(ROWS))
    assert not helpers.uses_python_udf(marked_df)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = table(
        spark, [(1, "ab"), (3, "a b"), (2, "ab\n"), (None, " ab"), (4, "ba")]
    )
    assert_same_rows(drop_exact_duplicates(docs_df), [(2, "ab\n"), (4, "ba")])


def test_full_hash_candidates_must_share_length_and_prefix(spark):
    docs_df = table(
        spark, [(1, PREFIX + "x"), (2, PREFIX + "y"), (3, "q" + PREFIX), (4, PREFIX)]
    )
    assert_same_rows(exact_dedup._find_candidate_ids(docs_df), [(1,), (2,)])


def test_handles_conflicting_column_names(spark):
    docs_df = helpers.with_conflicting_columns(table(spark, ROWS))
    helpers.assert_keeps_columns(mark_exact_duplicates(docs_df), replaced=["kept"])
    helpers.assert_keeps_columns(drop_exact_duplicates(docs_df))
