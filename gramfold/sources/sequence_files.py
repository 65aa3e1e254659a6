"""Hadoop SequenceFiles of 64-bit keys and text values, the distribution format of book n-grams."""

from pyspark.sql import DataFrame, SparkSession


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``(line_id, line)``, using any codec on the classpath.

    ``SparkContext.sequenceFile`` would pickle every record through a Python worker. Reading
    the same records with a bean encoder keeps the whole scan in the JVM.
    """
    load_class = spark._jvm.java.lang.Class.forName
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    text_class = load_class("org.apache.hadoop.io.Text")
    input_format = load_class("org.apache.hadoop.mapred.SequenceFileAsTextInputFormat")
    pair_rdd = spark._jsc.hadoopFile(
        str(path),
        input_format,
        text_class,
        text_class,
        spark.sparkContext.defaultParallelism,
    )
    encoder = encoders.tuple(encoders.bean(text_class), encoders.bean(text_class))
    records = DataFrame(
        spark._jsparkSession.createDataset(pair_rdd.rdd(), encoder).toDF(), spark
    )
    # Hadoop reuses the Text buffer, so only the first ``length`` bytes belong to the record.
    return records.selectExpr(
        "CAST(CAST(substring(_1.bytes, 1, _1.length) AS STRING) AS BIGINT) AS line_id",
        "CAST(substring(_2.bytes, 1, _2.length) AS STRING) AS line",
    )
