"""Jobs that find and compare spelling variants in the corpus and held-out text."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.operators import spelling
from gramfold.operators.counts import total_counts
from gramfold.queries.inputs import Inputs


def compare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare probabilities of curated variant pairs, flagging rarer forms that score higher."""
    inputs = Inputs(spark, data_dir)
    return spelling.compare_variants(inputs.model(), inputs.table("variant_pairs"))


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: continuations of the same context at edit distance 1."""
    return spelling.find_spelling_variants(Inputs(spark, data_dir).model())


def correct_sentence_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for held-out words with a much more frequent variant in their context."""
    inputs = Inputs(spark, data_dir)
    return spelling.correct_spelling(inputs.unfiltered_counts(), inputs.sentences())


def variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the variant pairs and the most frequent trigram in each."""
    inputs = Inputs(spark, data_dir)
    return spelling.variant_groups(
        total_counts(inputs.valid_rows()), inputs.table("variant_pairs")
    )
