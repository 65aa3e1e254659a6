"""Many-to-one joins on heavily skewed keys, such as words.

Hot keys are salted explicitly because adaptive query execution splits a skewed partition only
when both sides come directly from a shuffle. That does not hold for the most common join in this
library: a table joined to its own per-key aggregates.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from gramfold.functions.aggregates import aliased_exprs
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import is_small

SLICE_ROWS_SETTING = "spark.gramfold.rowsPerSlice"
_DEFAULT_SLICE_ROWS = 100_000
_SAMPLED_ROWS_PER_SLICE = 100

# Only the most frequent keys are salted. Any key past this limit has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


class _HotKeys:
    """Join keys with too many rows for one task, and the number of slices (salt values) of each."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        rows_per_slice = int(
            spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
        )
        samples_per_slice = min(rows_per_slice, _SAMPLED_ROWS_PER_SLICE)
        self._key_hash = xxhash64(*keys)
        hot_keys = (
            rows.select(self._key_hash.alias("_key"))
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .groupBy("_key")
            .agg(*aliased_exprs(_slices=f"ceil(count(*) / {samples_per_slice})"))
            .filter("_slices > 1")
            .orderBy(desc("_slices"))
            .limit(_MAX_HOT_KEYS)
            .toArrow()
        )
        self._slices = (
            broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None
        )
        self.join_keys = [*keys, "_slice"] if hot_keys.num_rows else list(keys)

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of each hot key to distribute them across its slices.

        The salt is derived from the input partition ID. This also spreads duplicate rows and is
        independent of row order, so a retried task assigns every row the same salt.
        """
        return self._with_slice(
            rows, "pmod(spark_partition_id(), coalesce(_slices, 1))"
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate the lookup table's rows for each hot key once per slice."""
        return self._with_slice(table, "explode(sequence(0, coalesce(_slices, 1) - 1))")

    def _with_slice(self, rows: DataFrame, slice_sql: str) -> DataFrame:
        if self._slices is None:
            return rows
        joined = rows.withColumn("_key", self._key_hash).join(
            self._slices, "_key", "left"
        )
        return joined.selectExpr(*rows.columns, f"{slice_sql} AS _slice")


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    """Raise if join key types differ, since e.g. an int and an equal bigint hash differently."""
    for key in keys:
        left_type = rows.schema[key].dataType
        right_type = table.schema[key].dataType
        if left_type != right_type:
            raise TypeError(
                f"the key {key} is {left_type} in the rows but {right_type} in the table"
            )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    allowance: int = 1,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    ``how`` is left, inner, left_semi or left_anti. A table that passes
    ``is_small(table, allowance)`` is broadcast. Otherwise both sides are shuffled with the hot
    keys salted, and if ``rows`` is small, the table is prefiltered by a semi join on key hashes.

    The shuffle join needs an extra scan of the keys of ``rows``. In a chain of joins, pass the
    cheaper initial DataFrame as ``keys_from``; it must contain every key in ``rows``.
    """
    _require_same_types(rows, table, keys)
    if is_small(table, allowance):
        return rows.join(broadcast(table), list(keys), how)
    key_source = rows if keys_from is None else keys_from
    if is_small(key_source):
        key_hash = xxhash64(*keys)
        source_hashes = broadcast(
            key_source.select(key_hash.alias("_wanted")).distinct()
        )
        table = table.join(source_hashes, key_hash == col("_wanted"), "left_semi")
    hot_keys = _HotKeys(key_source, keys)
    return (
        hot_keys.split(rows)
        .join(hot_keys.copy(table), hot_keys.join_keys, how)
        .drop("_slice")
    )


def lookup_all(rows: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Left-join several ``(table, keys)`` lookups whose keys are all columns of ``rows``."""
    joined = rows
    for table, keys in lookups:
        joined = lookup_join(joined, table, keys, keys_from=rows)
    return joined


def with_group_aggregates(
    rows: DataFrame, source: DataFrame, *groupings: tuple[Sequence[str], dict[str, str]]
) -> DataFrame:
    """Join per-key aggregates of ``source`` to ``rows``; unmatched rows get nulls.

    A grouping is ``(keys, {name: aggregate SQL})``. This works like a window aggregate partitioned
    by the keys, but avoids shuffling all rows of a key to a single task.
    """
    lookups = [
        (source.groupBy(*keys).agg(*aliased_exprs(**sql)), keys)
        for keys, sql in groupings
    ]
    return lookup_all(rows, *lookups)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare materialized ``rows`` for repeated lookup joins in an iterative algorithm.

    Yields a function that joins them to the current table. A large input is salted, partitioned,
    sorted and cached once, so each iteration shuffles only the table. If an executor is lost, its
    cached partitions are recomputed from the materialized rows.
    """
    if is_small(rows):
        yield lambda table: lookup_join(rows, table, keys, how)
        return
    hot_keys = _HotKeys(rows, keys)
    with _cache_partitioned_sorted(hot_keys.split(rows), hot_keys.join_keys) as cached:

        def join_table(table: DataFrame) -> DataFrame:
            _require_same_types(rows, table, keys)
            return cached.join(hot_keys.copy(table), hot_keys.join_keys, how).drop(
                "_slice"
            )

        yield join_table


@contextmanager
def indexed(
    table: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``repeated_lookup``, but for a fixed, materialized table and changing rows.

    Yields a function that left-joins the table to the current rows. A large table is partitioned
    and cached once. Each iteration probes it with only the distinct join keys, which avoids skew.
    """
    if is_small(table):
        yield lambda rows: rows.join(broadcast(table), list(keys), "left")
        return
    with _cache_partitioned_sorted(table, keys) as cached:

        def join_rows(rows: DataFrame) -> DataFrame:
            materialized = materialize(rows, "rows")
            matches = cached.join(
                materialized.selectExpr(*keys).distinct(), list(keys), "left_semi"
            )
            return lookup_join(materialized, materialize(matches, "matches"), keys)

        yield join_rows


@contextmanager
def _cache_partitioned_sorted(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by key, so a sort-merge join does not reshuffle them."""
    cached = rows.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        yield cached.hint("merge")
    finally:
        cached.unpersist()
