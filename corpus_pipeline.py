"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

The four filtering stages only drop rows: all columns pass through unchanged, regardless of name.
Null text is treated as empty, long texts are not truncated, and empty input yields empty output.
Ties are broken by smallest id, nulls last, and identical rows are deduplicated.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from gramfold.llm.cli import main
from gramfold.llm.decontamination import drop_contaminated
from gramfold.llm.exact_dedup import drop_exact_duplicates
from gramfold.llm.near_dedup import drop_near_duplicates
from gramfold.llm.quality import drop_low_quality
from gramfold.llm.queries import train_quality_model, tokenize_with_digests
from gramfold.llm.tables import read_table, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs=[run]))
