"""Input tables and derived DataFrames shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import assign_folds, drop_stopwords, valid_rows
from gramfold.operators.counts import total_counts, trigram_counts
from gramfold.operators.estimation import estimate
from gramfold.scale.scratch import materialize, scratch_path
from gramfold.scale.sizes import repartition_small_input
from gramfold.sources.fields import accepted
from gramfold.sources.model_lines import model_from_lines, parse_model_lines
from gramfold.sources.ngram_lines import drop_malformed, parse_ngrams
from gramfold.sources.tables import read_table


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return the job's output path, defaulting to a scratch path."""
    return str(output) if output else scratch_path(spark, "output")


@dataclass(frozen=True)
class Inputs:
    """Loader for one data directory. Nothing is cached: each call rereads its inputs."""

    spark: SparkSession
    data_dir: str
    seed: int = DEFAULT_SEED

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def valid_rows(self) -> DataFrame:
        """Return the valid rows of the main corpus, including those with stop words."""
        return valid_rows(self.table("ngram_rows"))

    def kept_rows(self) -> DataFrame:
        """Return the valid rows of the main corpus that contain no stop words."""
        return drop_stopwords(self.valid_rows(), self.table("stop_words"))

    def folded_rows(self) -> DataFrame:
        return assign_folds(self.kept_rows(), self.seed)

    def valid_lines(self) -> DataFrame:
        """Parse the second corpus into valid n-gram rows, including those with stop words."""
        return drop_malformed(parse_ngrams(self.table("ngram_lines")))

    def kept_lines(self) -> DataFrame:
        return drop_stopwords(self.valid_lines(), self.table("stop_words"))

    def sentences(self) -> DataFrame:
        """Return the held-out sentences, repartitioning small inputs for parallel tokenisation."""
        return repartition_small_input(self.table("heldout_sentences"))

    def counts(self) -> DataFrame:
        """Materialize per-fold and total trigram counts after stop word filtering."""
        return materialize(trigram_counts(self.folded_rows()), "counts")

    def unfiltered_counts(self) -> DataFrame:
        """Materialize total trigram counts without stop word filtering."""
        return materialize(total_counts(self.valid_rows()), "counts")

    def model(self) -> DataFrame:
        """Return the count table with deleted estimation probabilities."""
        return estimate(self.counts())

    def published_model(self) -> DataFrame:
        """Parse the previously published model from its text lines."""
        return model_from_lines(accepted(parse_model_lines(self.table("model_lines"))))
