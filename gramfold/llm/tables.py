"""Helpers for reading input tables, materializing intermediate tables and adding columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from gramfold.scale.scratch import materialize, scratch_path, scratch_scope
from gramfold.session import overridden
from gramfold.sources.filesystem import join
from gramfold.sources.tables import save_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def store_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` like ``store``, then delete its intermediate tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark), overridden(spark, _SHUFFLE_CLEANUP_CONF):
        return save_table(build(), path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )
