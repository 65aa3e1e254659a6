"""Helpers for reading and writing Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gramfold.schemas import TABLE_SCHEMAS
from gramfold.sources.filesystem import join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join(data_dir, f"{name}.parquet")
    )


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    With ``partition_by``, each value of that column gets a separately readable directory.
    """
    rows.write.parquet(str(path), partitionBy=partition_by)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    return saved_df if partition_by is None else saved_df.select(rows.columns)


def create_local_dataframe(
    spark: SparkSession, schema: str, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame with known size statistics from columns of Python values."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(spark_schema)), spark_schema
    )
