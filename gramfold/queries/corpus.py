"""Corpus parsing, cleaning and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators import audits, corpus
from gramfold.operators.counts import total_counts
from gramfold.queries.inputs import Inputs, resolve_output_path
from gramfold.schemas import TRIGRAM
from gramfold.sources import ngram_lines
from gramfold.sources.count_records import parse_count_records
from gramfold.sources.tables import read_table, save_table


def parse_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into typed fields, with a rejection reason for invalid lines."""
    return ngram_lines.parse_ngrams(read_table(spark, data_dir, "ngram_lines"))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows for the raw lines that have three words and a positive count."""
    return Inputs(spark, data_dir).valid_lines()


def drop_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows containing a stop word from the main corpus, with no other cleaning."""
    inputs = Inputs(spark, data_dir)
    return corpus.drop_stopwords(inputs.table("ngram_rows"), inputs.table("stop_words"))


def assign_folds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the filtered corpus into two folds, written to partitions ``fold=0`` and ``fold=1``."""
    folded_rows = Inputs(spark, data_dir, seed).folded_rows()
    assignments = folded_rows.selectExpr(*TRIGRAM, "year", "occurrences", "fold")
    return save_table(
        assignments, resolve_output_path(spark, output), partition_by="fold"
    )


def corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw corpus size N before and after stop-word filtering."""
    inputs = Inputs(spark, data_dir)
    return audits.corpus_total(inputs.valid_lines(), inputs.table("stop_words"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each stage of a build from the raw corpus."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return audits.stage_row_counts(parse_ngrams(spark, data_dir), stop_words)


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the main corpus that fail each data quality check."""
    return audits.corpus_quality(read_table(spark, data_dir, "ngram_rows"))


def book_concentration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams whose occurrences are mostly concentrated in a few books."""
    return audits.book_concentration(Inputs(spark, data_dir).kept_rows())


def count_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the saved count records are consistent enough to restart estimation from."""
    records = parse_count_records(read_table(spark, data_dir, "count_lines"))
    return audits.audit_count_records(records)


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and occurrences each stop word removes, in total and as the only match."""
    inputs = Inputs(spark, data_dir)
    return audits.stop_word_impact(inputs.valid_rows(), inputs.table("stop_words"))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive candidate stop words from the corpus and flag those already in the list."""
    inputs = Inputs(spark, data_dir)
    return audits.stop_word_candidates(
        total_counts(inputs.valid_rows()), inputs.table("stop_words")
    )
