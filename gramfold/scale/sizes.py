"""Size estimates for broadcast decisions and task sizing."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from gramfold.scale.scratch import materialize
from gramfold.session import overridden

TASK_BYTES_SETTING = "spark.gramfold.bytesPerTask"

# In Parquet this is about a million n-gram rows or words of text.
_DEFAULT_TASK_BYTES = 4 << 20
_MAX_PARTITIONS = 20_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the materialized, cached or local tables that ``df`` reads.

    Filters, aggregates and many-to-one joins never increase the row count, so this is an upper
    bound on their output. Selectivity is ignored: anything derived from a large table, or from a
    source of unknown size, counts as large until it is materialized.
    """
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame, multiplier: int = 1) -> bool:
    """Whether the table is within ``allowance`` times ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_input_bytes(df) <= multiplier * threshold


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` if its inputs are large, so it is cheap to reuse and its size is known."""
    return df if is_small(df) else materialize(df, label)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small to be split, so expensive per-row work uses all cores."""
    spark = df.sparkSession
    if estimate_input_bytes(df) > 2 * spark._jconf.filesMaxPartitionBytes():
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def small_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily reduce partition sizes for grouping ``df`` by high-cardinality keys.

    A group in memory is about 30 times the size of a row on disk, so with Spark's default splits
    both sides of the shuffle would spill. Only actions run inside the context are affected.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    task_bytes = _task_bytes(df)
    split_bytes = min(task_bytes, spark._jconf.filesMaxPartitionBytes())
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    num_partitions = min(input_bytes // task_bytes, _MAX_PARTITIONS)
    is_size_known = input_bytes < spark._jconf.defaultSizeInBytes()
    if is_size_known and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return overridden(spark, settings)


def repartition_for_small_tasks(df: DataFrame) -> DataFrame:
    """Repartition a materialized table for ``small_tasks``, regardless of its file splits."""
    num_partitions = min(estimate_input_bytes(df) // _task_bytes(df), _MAX_PARTITIONS)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def _task_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
