"""Approximate corpus queries using compact sketches.

The count-min sketch and the Bloom filter are ordinary tables, built by aggregation and queried by
a join. Spark's built-in versions are single objects that must fit on one machine, and its
count-min sketch does not support weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_union_agg

from gramfold.functions.aggregates import aliased_exprs
from gramfold.operators.corpus import with_decade
from gramfold.operators.counts import total_counts
from gramfold.scale.joins import lookup_all, lookup_join
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import materialize_unless_small
from gramfold.schemas import CONTEXT, TRIGRAM

_TRIGRAM_HASH = "xxhash64(w1, w2, w3)"

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

_BLOOM_WORD_COLUMNS = [f"bits{index}" for index in range(8)]
_TRIGRAMS_PER_BLOCK = 32


def estimate_cumulative_distinct(corpus: DataFrame) -> DataFrame:
    """Estimate cumulative distinct word, context and trigram counts by decade in one pass."""
    hashes = {word: f"xxhash64({word})" for word in TRIGRAM}
    hashes |= {"contexts": "xxhash64(w1, w2)", "trigrams": _TRIGRAM_HASH}
    sketches = {
        name: f"hll_sketch_agg({sql}, {_HLL_BITS})" for name, sql in hashes.items()
    }
    decades = (
        with_decade(corpus)
        .groupBy("decade")
        .agg(*aliased_exprs(n="sum(occurrences)", **sketches))
    )
    # An unpartitioned window is safe here: there is one row of fixed-size sketches per decade.
    cumulative_window = Window.orderBy("decade")
    merged = decades.select(
        "decade",
        F.sum("n").over(cumulative_window).alias("occurrences"),
        *(hll_union_agg(name).over(cumulative_window).alias(name) for name in sketches),
    )
    return merged.selectExpr(
        "decade",
        "occurrences",
        "hll_sketch_estimate(hll_union(hll_union(w1, w2), w3)) AS n_words",
        "hll_sketch_estimate(contexts) AS n_contexts",
        "hll_sketch_estimate(trigrams) AS n_trigrams",
    )


def find_frequent_contexts(corpus: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``(w1, w2, estimate, total)`` for contexts with support of at least ``1 / one_in``.

    The first pass aggregates into a fixed number of hash buckets. A frequent context implies a
    frequent bucket, and at most ``one_in`` buckets can be frequent, so the second pass counts only
    a small fraction of the contexts (Park, Chen and Yu, 1995). The resulting counts are exact.
    """
    bucketed = corpus.selectExpr(
        "*", f"pmod(xxhash64(w1, w2), {64 * int(one_in)}) AS bucket"
    )
    buckets = materialize(total_counts(bucketed, ["bucket"]), "buckets")
    total = buckets.selectExpr("coalesce(sum(r), 0)").first()[0]
    is_frequent = f"r >= {-(-total // one_in)}"
    candidates = lookup_join(
        bucketed, buckets.filter(is_frequent), ["bucket"], "left_semi"
    )
    frequent_contexts = total_counts(candidates, CONTEXT).filter(is_frequent)
    return frequent_contexts.selectExpr(*CONTEXT, "r AS estimate", f"{total}L AS total")


def estimate_count_quantiles(
    corpus: DataFrame,
    per_milles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate trigram count quantiles per decade, with rank error of at most ``1 / accuracy``."""
    levels = [int(level) for level in per_milles]
    fractions = ", ".join(f"{level / 1000}D" for level in levels)
    quantiles = f"percentile_approx(r, array({fractions}), {int(accuracy)})"
    return (
        total_counts(with_decade(corpus), ["decade", *TRIGRAM])
        .groupBy("decade")
        .agg(*aliased_exprs(n_trigrams="count(*)", quantiles=quantiles))
        .selectExpr(
            "decade", "n_trigrams", "posexplode(quantiles) AS (index, threshold)"
        )
        .withColumn("per_mille", expr(f"array({', '.join(map(str, levels))})[index]"))
        .selectExpr("decade", "per_mille", "n_trigrams", "threshold")
    )


def _with_hash_key(trigrams: DataFrame) -> DataFrame:
    """Add a 64-bit trigram hash as ``key`` to avoid shuffling the word columns."""
    return trigrams.selectExpr("*", f"{_TRIGRAM_HASH} AS key")


def _sketch_cell_exprs(depth: int, width: int) -> list[str]:
    """Return SQL for a key's flattened cell index in each row of the sketch."""
    return [
        f"{row * width} + pmod(xxhash64(key, {row}), {width})" for row in range(depth)
    ]


def build_count_sketch(
    corpus: DataFrame, depth: int = 4, width: int = 1 << 19
) -> DataFrame:
    """Build a count-min sketch (Cormode and Muthukrishnan, 2005) of up to ``depth * width`` cells.

    An estimate exceeds the true count by more than ``e * N`` with probability below
    ``(e * width) ** -depth``. With the defaults, that is 0.14% for ``e = 1e-5``.
    Cells are aggregated map-side, so the single shuffle does not grow with the number of trigrams.
    """
    cells = f"stack({depth}, {', '.join(_sketch_cell_exprs(depth, width))}) AS cell"
    counters = total_counts(
        _with_hash_key(corpus).selectExpr(cells, "occurrences"), ["cell"]
    )
    return counters.selectExpr("*", f"{int(depth)} AS depth", f"{int(width)} AS width")


def estimate_counts(trigrams: DataFrame, sketch: DataFrame) -> DataFrame:
    """Add ``estimate``, an upper bound on the true count, using only a stored sketch."""
    depth, width = sketch.selectExpr("depth", "width").first() or (1, 1)
    cells = {
        f"cell{row}": expr(sql)
        for row, sql in enumerate(_sketch_cell_exprs(depth, width))
    }
    counters = sketch.selectExpr("cell", "r")
    lookups = ((counters.toDF(cell, f"r_{cell}"), [cell]) for cell in cells)
    queries = _with_hash_key(materialize_unless_small(trigrams, "asked"))
    joined = lookup_all(queries.withColumns(cells), *lookups)
    min_counter = (
        f"array_min(array({', '.join(f'coalesce(r_{cell}, 0)' for cell in cells)}))"
    )
    return joined.selectExpr(*trigrams.columns, f"{min_counter} AS estimate")


def _with_bloom_positions(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Add each key's ``block`` and a single-bit mask for each 64-bit word of that block."""
    masks = (
        f"shiftleft(1L, CAST(xxhash64(key, {index}) & 63 AS INT)) AS {word}_mask"
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    )
    return keys.selectExpr("*", f"pmod(key, {n_blocks}L) AS block", *masks)


def build_membership_filter(corpus: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter (Putze, Sanders and Singler, 2007) of the corpus trigrams.

    It uses about 18 bits per distinct trigram, including block ids, and has a false positive rate
    of about 0.1%.
    """
    keys = materialize(_with_hash_key(corpus).select("key").distinct(), "keys")
    n_blocks = keys.count() // _TRIGRAMS_PER_BLOCK + 1
    bit_aggs = aliased_exprs(
        **{word: f"bit_or({word}_mask)" for word in _BLOOM_WORD_COLUMNS}
    )
    blocks = _with_bloom_positions(keys, n_blocks).groupBy("block").agg(*bit_aggs)
    return blocks.selectExpr("*", f"{n_blocks}L AS n_blocks")


def check_membership(trigrams: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is true for every trigram inserted into the stored filter."""
    (n_blocks,) = bloom_filter.select("n_blocks").first() or (1,)
    queries = _with_hash_key(materialize_unless_small(trigrams, "asked"))
    joined = lookup_join(
        _with_bloom_positions(queries, n_blocks), bloom_filter, ["block"]
    )
    all_bits_set = " AND ".join(
        f"({word} & {word}_mask) != 0" for word in _BLOOM_WORD_COLUMNS
    )
    return joined.selectExpr(
        *trigrams.columns, f"coalesce({all_bits_set}, false) AS maybe_known"
    )
