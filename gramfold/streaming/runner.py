"""Shared streaming utilities: file sources, deduplication and an exactly-once sink."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gramfold.scale.scratch import scratch_path, scratch_scope
from gramfold.session import overridden
from gramfold.sources.filesystem import join
from gramfold.sources.store import Draft, TableStore

KEEP_VERSIONS_SETTING = "spark.gramfold.keepVersions"
_DEFAULT_KEEP_VERSIONS = 2
_BATCH_BYTES = 8 << 30

# By default Spark skips subdirectories and files over a week older than the newest it has seen.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "3650000d", "recursiveFileLookup": "true"}

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted. Unless the
# session overrides it, state is stored in RocksDB, where executor heap size does not limit it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_row_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Stream rows from files arriving in ``input_dir``, using an explicit schema.

    Files are read recursively and regardless of their age. A backlog is processed in
    micro-batches of at most ``batch_bytes`` of input.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return (
        reader.options(**_FILE_SOURCE_OPTIONS).format(file_format).load(str(input_dir))
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files arriving in ``input_dir``."""
    return read_row_stream(spark, input_dir, "line string", "text", batch_bytes)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep only the first record for each ``key``, no matter how late duplicates arrive.

    Spark's streaming deduplication has no map-side step, so every duplicate of a hot key would be
    shuffled to one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), keys))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def stream_into_store(
    stream_df: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
    **notes: Any,
) -> StreamingQuery:
    """Start a query that updates the ``TableStore`` in ``folder`` through ``apply_batch``.

    Changes are committed atomically with the batch ID, so a batch replayed after a crash is
    skipped and every row is applied exactly once. Empty batches after the first are no-ops. Data
    written by this run is deleted once the last ``KEEP_VERSIONS_SETTING`` versions no longer
    reference it, so that setting controls how long a snapshot stays readable.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates.
    """
    spark = stream_df.sparkSession
    store = TableStore(spark, folder)
    keep_versions = int(
        spark.conf.get(KEEP_VERSIONS_SETTING, str(_DEFAULT_KEEP_VERSIONS))
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Even a replayed batch must be evaluated exactly once for its state to be saved.
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            snapshot = store.current()
            last_batch_id = snapshot.notes.get("batch", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{folder} is at batch {last_batch_id}, but its checkpoint at {batch_id}"
                )
            staged_df = spark.read.schema(batch_df.schema).parquet(path)
            # The first batch creates the tables, even if it is empty.
            if batch_id > last_batch_id and (
                last_batch_id < 0 or not staged_df.isEmpty()
            ):
                with store.change(batch=batch_id, **notes) as draft:
                    apply_batch(staged_df, draft)
                if draft.tables != snapshot.tables:
                    store.trim(keep_versions)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with overridden(spark, defaults):
        return writer.start(checkpointLocation=join(folder, "checkpoint"))
