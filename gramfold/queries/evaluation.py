"""Jobs that evaluate the model on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.operators import evaluation
from gramfold.queries.inputs import Inputs


def heldout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model coverage of the held-out text, with misses broken down by reason."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_coverage(
        inputs.model(), inputs.sentences(), inputs.table("stop_words")
    )


def sentence_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held-out sentence's perplexity, interpolating with lower-order models."""
    inputs = Inputs(spark, data_dir)
    return evaluation.sentence_perplexity(
        inputs.model(), inputs.sentences(), inputs.table("stop_words")
    )


def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out next-word accuracy when ranking by probability and by raw count."""
    inputs = Inputs(spark, data_dir)
    return evaluation.next_word_accuracy(
        inputs.model(), inputs.sentences(), inputs.table("stop_words")
    )


def class_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each frequency class's predicted mass with its share of the second corpus."""
    inputs = Inputs(spark, data_dir)
    return evaluation.class_calibration(inputs.model(), inputs.kept_lines())
