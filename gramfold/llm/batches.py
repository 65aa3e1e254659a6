"""Apply Python functions to texts in size-bounded chunks, regardless of Spark's batch size."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed per-row overhead, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 256


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices of at most ``limit`` bytes. An oversized text gets its own slice."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, limit
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few chunks, unless the session already sets a limit.

    Spark's default suits short rows. With documents it uses hundreds of megabytes per worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def chunked_udf(
    func: Callable[..., pa.Array | list], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on each chunk.

    ``func`` must return one value per row. The UDF is marked nondeterministic only to prevent
    Spark from evaluating it again for a filter.
    """
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunks(columns[0], limit):
                yield pa.array(func(*(column[chunk] for column in columns)), arrow_type)

    return arrow_udf(apply, return_type).asNondeterministic()


def map_chunks(
    df: DataFrame,
    func: Callable[..., dict | list[dict]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to any number of output rows with ``func(texts, *other_columns)``.

    The first column of ``df`` must hold the texts. ``func`` returns either a dict of columns or a
    list of rows.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.column(0), limit):
                result = func(*batch[chunk].columns)
                if isinstance(result, dict):
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)
                else:
                    yield pa.RecordBatch.from_pylist(result, arrow_schema)

    return df.mapInArrow(apply, schema)


class _PickleByValue:
    """Wrapper that cloudpickles an object with its class code and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel ``(range indices, values)`` arrays."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )
