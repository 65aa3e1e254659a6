"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical apart from ASCII white space. Only built-in functions run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm.tables import store
from gramfold.llm.words import WHITE_SPACE
from gramfold.scale.joins import lookup_join
from gramfold.scale.key_filter import FILTER_WORDS, flag_candidate_rows

PREFIX_BYTES = 64

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def normalize_text(text: Column) -> Column:
    """The UTF-8 bytes of a text without its ASCII white space. Null counts as empty."""
    for space in WHITE_SPACE.decode():
        text = replace(text, lit(space))
    return coalesce(text, lit("")).cast("binary")


def mark_exact_duplicates(
    docs: DataFrame,
    columns: Sequence[str | Column] = ("*",),
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Give every row of ``(doc_id, text)`` its ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts, the row with the most code points stays, and then the one with the smallest
    ``doc_id``. ``columns`` are returned with the verdict; leave the text out and none is shuffled.

    Null, empty and blank texts form one group, and long texts are compared whole. A null id ranks
    last. Repeated rows all count, and exactly one row of each group is kept. An empty table gives
    an empty result. The three new columns replace any of the same names.
    """
    judged = _resolve_duplicates(docs, columns, filter_words)
    carried = [
        name
        for name in judged.schema["row"].dataType.names
        if name.lower() not in _RESULT_COLUMNS
    ]
    return judged.select(
        *(judged.row[name].alias(name) for name in carried), *_RESULT_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that ``mark_exact_duplicates`` keeps, with all their columns unchanged."""
    return _resolve_duplicates(docs, ["*"], FILTER_WORDS).filter("kept").select("row.*")


def _resolve_duplicates(
    docs: DataFrame, columns: Sequence[str | Column], filter_words: int
) -> DataFrame:
    """Hash only the survivors in full. A row that is flagged needlessly turns out to be alone."""
    rows = docs.select(struct(*columns).alias("row"), "doc_id", "text")
    flagged = flag_candidate_rows(
        rows, _find_candidate_ids(docs), filter_words=filter_words
    )
    unique = flagged.filter("NOT wanted").selectExpr(
        "row", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return unique.unionByName(_group_by_full_hash(flagged.filter("wanted")))


def _find_candidate_ids(docs: DataFrame) -> DataFrame:
    """The ids of the rows that share both their length and their prefix with another row."""
    keys = docs.select(
        "doc_id", normalize_text(col("text")).alias("content")
    ).selectExpr(
        "doc_id",
        "length(content) AS length",
        f"xxhash64(substring(content, 1, {PREFIX_BYTES})) AS prefix",
    )
    same_length = _filter_duplicate_keys(store(keys, "keys"), ["length"])
    return _filter_duplicate_keys(same_length, ["length", "prefix"]).select("doc_id")


def _filter_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    shared = store(
        rows.groupBy(*keys).count().filter("count > 1").select(*keys), "groups"
    )
    return store(lookup_join(rows, shared, keys, "left_semi"), "survivors")


def _group_by_full_hash(rows: DataFrame) -> DataFrame:
    rank = struct(
        (-coalesce(length("text"), lit(0))).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("spacing"),
        monotonically_increasing_id().alias("copy"),
    )
    digest = unhex(sha2(normalize_text(col("text")), 256))
    hashed = store(
        rows.select("row", digest.alias("digest"), rank.alias("rank")), "hashes"
    )
    groups = hashed.groupBy("digest").agg(
        *aliased_exprs(best="min(rank)", group_size="count(*)")
    )
    return lookup_join(hashed, store(groups, "groups"), ["digest"], "inner").selectExpr(
        "row", "best.doc_id AS keep_id", "group_size", "rank.copy = best.copy AS kept"
    )
