"""Spelling variant comparison, detection and grouping, and spelling correction."""

from pyspark.sql import DataFrame

from gramfold.functions.aggregates import aliased_exprs
from gramfold.operators.corpus import extract_trigrams
from gramfold.operators.edit_neighbours import join_one_edit_apart
from gramfold.scale.components import connected_components
from gramfold.scale.joins import lookup_all, lookup_join, with_group_aggregates
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM

SIDE_COLUMNS = {side: [f"{side}_{word}" for word in TRIGRAM] for side in "ab"}


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Drop variant pairs with a null in any of the six word columns."""
    return pairs.dropna(subset=[*SIDE_COLUMNS["a"], *SIDE_COLUMNS["b"]])


def look_up_sides(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Add a trigram table's ``columns`` for both sides of each pair, suffixed ``_a`` and ``_b``."""
    values = table.selectExpr(*TRIGRAM, *columns)
    lookups = (
        (values.toDF(*keys, *(f"{column}_{side}" for column in columns)), keys)
        for side, keys in SIDE_COLUMNS.items()
    )
    return lookup_all(pairs, *lookups)


def compare_variants(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare counts and probabilities per pair; set ``inverted`` if the rarer side scores higher."""
    return look_up_sides(pairs, model, "r", "p").selectExpr(
        "pair_id",
        "r_a",
        "r_b",
        "p_a",
        "p_b",
        "try_divide(p_a, p_b) AS ratio",
        "(r_a < r_b AND p_a > p_b) OR (r_b < r_a AND p_b > p_a) AS inverted",
    )


def _filter_by_min_length(trigrams: DataFrame, min_length: int) -> DataFrame:
    """Drop rows with a short ``w3``, as most short words are one edit from an unrelated word."""
    if min_length < 2:
        raise ValueError(f"min_length must be at least 2, not {min_length}")
    return trigrams.filter(f"length(w3) >= {int(min_length)}")


def find_spelling_variants(model: DataFrame, min_length: int = 3) -> DataFrame:
    """Find pairs of next words at edit distance 1 within a context, more frequent word first."""
    words = _filter_by_min_length(model, min_length).selectExpr(*TRIGRAM, "r", "p")
    pairs = join_one_edit_apart(words, words)
    return pairs.filter("r > other_r OR (r = other_r AND w3 < other_w3)").selectExpr(
        *CONTEXT,
        "w3 AS common_word",
        "other_w3 AS rare_word",
        "r AS r_common",
        "other_r AS r_rare",
        "p AS p_common",
        "other_p AS p_rare",
        "other_r < r AND other_p > p AS inverted",
    )


def correct_spelling(
    counts: DataFrame, sentences: DataFrame, min_length: int = 3, min_ratio: int = 5
) -> DataFrame:
    """Suggest the most frequent spelling at edit distance 1 for words in ``sentences``.

    A suggestion must occur in the same context at least ``min_ratio`` times as often as the
    original word, including its current occurrence.
    """
    positions = _filter_by_min_length(
        extract_trigrams(sentences, ["sentence_id"]), min_length
    )
    positions = materialize_unless_small(positions, "positions")
    frequent = counts.filter(f"r >= {int(min_ratio)} AND w3 != ''").selectExpr(
        *TRIGRAM, "r"
    )
    observed = positions.selectExpr(*TRIGRAM).distinct().join(counts, TRIGRAM, "left")
    observed = observed.selectExpr(*TRIGRAM, "coalesce(r, 0) AS word_count")
    # Prefilter: a word can only have a suggestion if its context's maximum count meets the ratio.
    possible_typos = with_group_aggregates(
        materialize_unless_small(observed, "written"),
        frequent,
        (CONTEXT, {"top": "max(r)"}),
    ).filter(f"top DIV {int(min_ratio)} > word_count")
    possible_typos = materialize(possible_typos.drop("top"), "doubtful")
    candidates = lookup_join(
        frequent, possible_typos.selectExpr(*CONTEXT).distinct(), CONTEXT, "left_semi"
    )
    suggestions = (
        join_one_edit_apart(
            possible_typos, materialize_unless_small(candidates, "rivals")
        )
        .filter(f"other_r DIV {int(min_ratio)} > word_count")
        .groupBy(*TRIGRAM, "word_count")
        .agg(
            *aliased_exprs(
                suggestion="min_by(other_w3, struct(-other_r, other_w3))",
                suggestion_count="max(other_r)",
            )
        )
    )
    return lookup_join(
        positions, materialize(suggestions, "suggestions"), TRIGRAM, "inner"
    ).selectExpr(
        "sentence_id",
        "position",
        "w3 AS word",
        "word_count",
        "suggestion",
        "suggestion_count",
    )


def variant_groups(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group variants into connected components and label each with its most frequent trigram."""
    pairs = filter_complete_pairs(pairs)
    word_columns = ", ".join([*SIDE_COLUMNS["a"], *SIDE_COLUMNS["b"]])
    trigrams = pairs.selectExpr(f"stack(2, {word_columns}) AS (w1, w2, w3)").distinct()
    nodes = trigrams.join(counts, TRIGRAM, "left").selectExpr(
        *TRIGRAM, "coalesce(r, 0) AS r", "monotonically_increasing_id() AS node"
    )
    nodes = materialize(nodes, "nodes")
    edges = look_up_sides(pairs, nodes, "node").selectExpr("node_a AS a", "node_b AS b")
    components = connected_components(materialize(edges, "edges"))
    members = materialize(nodes.join(components, "node"), "members")
    aggs = {
        "best": "min(struct(-r, w1, w2, w3))",
        "group_size": "count(*)",
        "group_r": "sum(r)",
    }
    return with_group_aggregates(members, members, (["component"], aggs)).selectExpr(
        *TRIGRAM,
        "r",
        *(f"best.{w} AS best_{w}" for w in TRIGRAM),
        "group_size",
        "group_r",
    )
