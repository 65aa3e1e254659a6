"""Streaming data quality metrics for the counts delivered by libraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gramfold.functions.aggregates import aliased_exprs, sums
from gramfold.functions.time import utc_hour
from gramfold.operators.corpus import IS_VALID
from gramfold.sources.store import Draft, TableStore
from gramfold.streaming.runner import deduplicate_stream, stream_into_store

_METRICS = {
    "n_records": "1L",
    "n_invalid": f"if({IS_VALID}, 0L, 1L)",
    "n_late": "if(arrived_at > counted_at + INTERVAL 1 HOUR, 1L, 0L)",
    "occurrences": f"if({IS_VALID}, occurrences, 0L)",
}


def _aggregate_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("hour_start", "library").agg(*sums(*_METRICS))


def monitor_deliveries(
    deliveries_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track volume, invalid records and late records per library and UTC hour of ``counted_at``.

    No watermark is used. Metrics accumulate in the stored table rather than in streaming state,
    so a record counts toward its event-time hour no matter how late it arrives.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append("hours", _aggregate_metrics(batch_df), _aggregate_metrics)

    records_df = deliveries_df.filter("counted_at IS NOT NULL").select(
        "record_id",
        utc_hour("counted_at").alias("hour_start"),
        *aliased_exprs(library="coalesce(library, 'unknown')", **_METRICS),
    )
    return stream_into_store(
        deduplicate_stream(records_df, "record_id"), folder, process_batch, interval
    )


def read_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly metrics maintained by ``monitor_deliveries``."""
    return _aggregate_metrics(TableStore(spark, folder).current().read("hours"))
