"""Write a single ordered text file without coalescing to one partition."""

import itertools
import os
import shutil

from pyspark.sql import DataFrame, SparkSession

from gramfold.sources.filesystem import FileSystem, join, require_absent
from gramfold.sources.text import write_lines

SEQUENTIAL_COPY_SETTING = "spark.gramfold.allowSequentialCopy"

_LOCAL_URI_PREFIX = "file:///"


def require_concat_support(spark: SparkSession, folder: str) -> None:
    """Raise if concatenating part files needs a sequential copy and that is not enabled."""
    fs = FileSystem(spark, folder)
    allow_sequential_copy = (
        spark.conf.get(SEQUENTIAL_COPY_SETTING, "false").lower() == "true"
    )
    if not (
        allow_sequential_copy or fs.can_splice(folder) or fs.uri == _LOCAL_URI_PREFIX
    ):
        raise ValueError(
            f"{fs.uri} cannot join files in parallel: write shards, "
            f"or set {SEQUENTIAL_COPY_SETTING} to true"
        )


def write_single_file(lines: DataFrame, folder: str, file_name: str) -> None:
    """Atomically write ordered lines as a single file in a new folder.

    Executors sort and write part files inside that folder, which are then concatenated in place.
    HDFS concatenates their blocks without copying data. On a mounted file system, which must be
    shared for Spark to write to it, executors copy the parts into their byte ranges in parallel.

    Object stores support neither method, so the parts are copied sequentially, and only if
    ``SEQUENTIAL_COPY_SETTING`` is enabled.
    """
    spark = lines.sparkSession
    require_absent(spark, folder)
    require_concat_support(spark, folder)
    fs = FileSystem(spark, folder)
    with fs.temporary_folder(folder, "_parts") as staging_folder:
        parts_folder = join(staging_folder, "lines")
        write_lines(lines, parts_folder, to_be_joined=True)
        part_paths = (join(parts_folder, part) for part in fs.names(parts_folder))
        part_sizes = {path: size for path in part_paths if (size := fs.size(path))}
        temp_path = join(parts_folder, f".{file_name}")
        if not part_sizes:
            fs.create_empty(temp_path)
        elif len(part_sizes) == 1:
            (temp_path,) = part_sizes
        elif fs.can_splice(parts_folder):
            fs.splice(list(part_sizes), temp_path)
        elif fs.uri == _LOCAL_URI_PREFIX:
            local_part_sizes = {
                fs.mounted_path(path): size for path, size in part_sizes.items()
            }
            _copy_in_parallel(spark, local_part_sizes, fs.mounted_path(temp_path))
        else:
            fs.copy_together(list(part_sizes), temp_path)
        fs.rename(temp_path, join(folder, file_name))


def _copy_in_parallel(
    spark: SparkSession, part_sizes: dict[str, int], target: str
) -> None:
    """Copy each part to its byte range in ``target``, one task per part. Retries are idempotent."""
    with open(target, "xb") as target_file:
        target_file.truncate(sum(part_sizes.values()))

    def copy_part(part_with_offset: tuple[str, int]) -> None:
        part, offset = part_with_offset
        with open(part, "rb") as source, open(target, "r+b") as sink:
            sink.seek(offset)
            shutil.copyfileobj(source, sink)
            sink.flush()
            os.fsync(sink.fileno())

    part_offsets = list(
        zip(part_sizes, itertools.accumulate(part_sizes.values(), initial=0))
    )
    spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(copy_part)
