"""Read and write UTF-8 text files as DataFrames with a single ``line`` column."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.scale.ordering import number_rows
from gramfold.session import overridden

# Part files have five-digit numbers. Beyond this limit, names no longer sort in partition order.
MAX_FILES = 100_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_BYTE_ORDER_MARK = "CAST(X'EFBBBF' AS STRING)"
_IS_FIRST_ROW_IN_PARTITION = "monotonically_increasing_id() = shiftleft(CAST(spark_partition_id() AS BIGINT), 33)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory tree or glob, optionally compressed. Lines end in CR, LF or CRLF.

    A directory with no files indicates a failed job, so it raises instead of returning no rows.
    """
    lines_df = spark.read.text(str(path), recursiveFileLookup=True).selectExpr(
        "value AS line"
    )
    if len(lines_df._jdf.inputFiles()) == 0:
        raise FileNotFoundError(f"there are no files in {path}")
    return lines_df


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as ``(line_no, file_name, line)``, numbered across files in name order."""
    lines_df = spark.read.text(str(path)).selectExpr(
        "_metadata.file_name", "_metadata.file_block_start", "value AS line"
    )
    numbered_df = number_rows(
        lines_df, "line_no", block="struct(file_name, file_block_start)"
    )
    return numbered_df.drop("file_block_start")


def write_lines(
    lines_df: DataFrame, folder: str, *, to_be_joined: bool = False
) -> None:
    """Write a new directory with one file per partition, named in partition order.

    Readers strip U+FEFF at the start of a file as a byte order mark (BOM), so an extra BOM is
    prepended to a first line that starts with that character. If the files will be concatenated
    (``to_be_joined``), only the first file needs this.
    """
    is_first = (
        "monotonically_increasing_id() = 0"
        if to_be_joined
        else _IS_FIRST_ROW_IN_PARTITION
    )
    needs_bom = f"{is_first} AND startswith(line, {_BYTE_ORDER_MARK})"
    escaped_df = lines_df.selectExpr(
        f"if({needs_bom}, concat({_BYTE_ORDER_MARK}, line), line)"
    )
    spark = lines_df.sparkSession
    keys_to_cap = [
        key
        for key in _PARTITION_SETTINGS
        if int(spark.conf.get(key, None) or 0) > MAX_FILES
    ]
    with overridden(spark, dict.fromkeys(keys_to_cap, str(MAX_FILES))):
        escaped_df.write.option("maxRecordsPerFile", 0).text(str(folder))
