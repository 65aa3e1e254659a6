"""Ranks, row numbers and running sums that never sort a whole group in one task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number, spark_partition_id

from gramfold.functions.aggregates import aliased_exprs
from gramfold.scale.scratch import materialize
from gramfold.sources.tables import create_local_dataframe

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    Spark also applies the limit on the map side (WindowGroupLimit), so each task shuffles at most
    ``k`` rows per group. Raises ``ValueError`` if ``k`` is too large for that optimization.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if not 1 <= k <= int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"k must be between 1 and {conf_key}, not {k}")
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {int(k)}")


def number_rows(
    df: DataFrame, output_col: str, block: str = "spark_partition_id()"
) -> DataFrame:
    """Add consecutive 1-based row numbers to a sorted DataFrame without shuffling its rows.

    ``block`` is a SQL expression that identifies and orders runs of consecutive rows within a
    partition. The default suits the output of ``orderBy``. Only one count per block is collected.
    """
    with_ids = df.selectExpr(
        "*", f"{block} AS _block", "monotonically_increasing_id() AS _id"
    )
    materialized = materialize(with_ids, "numbered")
    block_id = "CAST(_block AS STRING)"
    stats = materialized.groupBy("_block").agg(
        *aliased_exprs(id=block_id, start="min(_id)", size="count(*)")
    )
    blocks = sorted(stats.collect())
    first_row_numbers = itertools.accumulate((b.size for b in blocks), initial=1)
    offsets = [first - b.start for b, first in zip(blocks, first_row_numbers)]
    offsets_df = create_local_dataframe(
        df.sparkSession,
        "_block_id string, _shift bigint",
        [[b.id for b in blocks], offsets],
    )
    with_offsets = materialized.join(
        broadcast(offsets_df), expr(f"{block_id} = _block_id")
    )
    return with_offsets.selectExpr(f"_id + _shift AS {output_col}", *df.columns)


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    Rows are range-partitioned evenly, so a skewed group spans many partitions. Each partition is
    summed locally, then offset by the group's total from preceding partitions. Only groups that
    cross a partition boundary need an offset, so the offset table has at most one row per partition.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        materialized.groupBy(*group_cols, "_range")
        .agg(*aliased_exprs(_sum=f"sum({value_col})"))
        .select(
            *group_cols,
            "_range",
            F.sum("_sum").over(preceding_window).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        materialized.withColumn("_sum", F.sum(value_col).over(cumulative_window))
        .join(broadcast(offsets_df), [*group_cols, "_range"], "left")
        .selectExpr(*df.columns, f"_sum + coalesce(_carried, 0) AS {output_col}")
    )
