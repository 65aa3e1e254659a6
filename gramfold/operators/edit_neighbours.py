"""An exact join of trigrams with the same context whose last words are at edit distance 1.

A word of n characters matches n patterns of length n, with a wildcard replacing one character,
and n + 1 patterns of length n + 1, with a wildcard inserted. Two distinct words share a pattern
if and only if they differ by one substitution, insertion or deletion. Using the pattern as the
join key therefore yields only true matches, regardless of how many words the context has.
"""

from pyspark.sql import DataFrame

from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import repartition_small_input
from gramfold.schemas import CONTEXT, TRIGRAM

# A pattern is hashed as the chunk around its wildcard plus a hash of the rest of the word,
# which all patterns of that chunk share. This limits the hashing cost for very long words.
_CHUNK = 64


def _generate_edit_patterns(trigrams: DataFrame) -> DataFrame:
    """Return ``(id, pattern)`` for every wildcard pattern of each ``w3``, both as 64-bit hashes."""
    suffix_expr = f"substr(w3, start + {_CHUNK + 1} - squeezed)"
    chunks = (
        trigrams.selectExpr("id", *TRIGRAM, "explode(array(0, 1)) AS squeezed")
        .selectExpr(
            "*", f"explode(sequence(0, length(w3) + squeezed - 1, {_CHUNK})) AS start"
        )
        .selectExpr(
            "id",
            "squeezed",
            f"substr(w3, start + 1, {_CHUNK} - squeezed) AS chunk",
            f"xxhash64(w1, w2, left(w3, start), {suffix_expr}) AS rest",
        )
    )
    wildcards = chunks.selectExpr(
        "*", "explode(sequence(0, length(chunk) + squeezed - 1)) AS at"
    )
    pattern = "xxhash64(rest, substr(chunk, 1, at), substr(chunk, at + 2 - squeezed)) AS pattern"
    return wildcards.selectExpr("id", pattern)


def _self_join_on_pattern(trigrams: DataFrame) -> DataFrame:
    """Return ``(id, other_id)``, in both directions, for distinct trigrams that share a pattern.

    A pattern matches at most one word per character of the alphabet, so there are no hot keys.
    Nearly all patterns match a single word; one sort filters those out before the join.
    """
    is_shared = (
        "min(id) OVER (PARTITION BY pattern) != max(id) OVER (PARTITION BY pattern)"
    )
    flagged = _generate_edit_patterns(repartition_small_input(trigrams)).selectExpr(
        "*", f"{is_shared} AS shared"
    )
    shared = materialize(flagged.filter("shared").drop("shared"), "patterns")
    pairs = shared.join(shared.toDF("other_id", "pattern"), "pattern").filter(
        "id != other_id"
    )
    return pairs.drop("pattern").distinct()


def _join_on_pattern(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(id, other_id)`` matches from left to right, without pairing within either side."""
    right_patterns = (
        _generate_edit_patterns(repartition_small_input(right))
        .toDF("other_id", "pattern")
        .hint("merge")
    )
    pairs = (
        _generate_edit_patterns(repartition_small_input(left))
        .join(right_patterns, "pattern")
        .filter("id != other_id")
    )
    return pairs.drop("pattern").distinct()


def join_one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join trigrams that share a context and whose last words are at edit distance 1.

    Both inputs must be materialized, with one row per trigram and no empty ``w3``. The result has
    the columns of ``left`` plus the non-context columns of ``right``, prefixed with ``other_``.
    Only hashes pass through the large shuffle; the words are joined back afterwards and verified,
    so hash collisions cannot produce false positives.
    """
    trigram_id = "xxhash64(w1, w2, w3) AS id"
    left_keyed = left.selectExpr("*", trigram_id)
    right_keyed = right.selectExpr("*", trigram_id)
    id_pairs = (
        _self_join_on_pattern(left_keyed)
        if right is left
        else _join_on_pattern(left_keyed, right_keyed)
    )
    renames = {
        column: f"other_{column}"
        for column in right_keyed.columns
        if column not in CONTEXT
    }
    return (
        id_pairs.join(left_keyed, "id")
        .join(right_keyed.withColumnsRenamed(renames), ["other_id", *CONTEXT])
        .filter("levenshtein(w3, other_w3, 1) = 1")
        .drop("id", "other_id")
    )
