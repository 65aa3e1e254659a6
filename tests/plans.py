"""Helpers for controlling Spark's physical plan and inspecting the executed plan."""

from pyspark.sql import DataFrame

# Force large-input plans on small tables: disable broadcasts, salt keys, keep multiple partitions.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.gramfold.rowsPerSlice": "3",
}


def final_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
