"""Ingest raw files into typed tables. Every line is either loaded or quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gramfold.functions.aggregates import aliased_exprs
from gramfold.scale.scratch import materialize
from gramfold.sources.fields import accepted, rejected
from gramfold.sources.filesystem import require_absent
from gramfold.sources.model_lines import model_from_lines, parse_model_lines
from gramfold.sources.ngram_lines import (
    fail_on_bad_count,
    parse_ngrams,
    read_corpus_lines,
)
from gramfold.sources.tables import save_table
from gramfold.sources.text import read_lines


def quarantine_path(output: str, override: str | None = None) -> str:
    """Return the quarantine path: ``override`` if given, otherwise ``<output>-rejected``."""
    return str(override) if override else f"{str(output).rstrip('/')}-rejected"


def _clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid rows to avoid storing their data twice."""
    return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))


def quarantine_rejects(
    parsed: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason and return the valid rows.

    The input is materialized so that it is parsed only once. With ``strict``, raises
    ``ValueError`` if any line is rejected.
    """
    materialized = materialize(_clear_valid_raw_text(parsed), "parsed")
    quarantined = save_table(rejected(materialized), quarantine)
    if strict and not quarantined.isEmpty():
        raise ValueError(
            f"{quarantined.count()} lines were rejected; they are in {quarantine}"
        )
    return accepted(materialized)


def ingest_corpus(
    spark: SparkSession,
    corpus: str,
    output: str,
    file_format: str = "sequence",
    strict: bool = False,
) -> DataFrame:
    """Convert a raw corpus to a typed table, in one pass and without a shuffle.

    Returns the valid rows, which are written to the ``output/status=valid`` partition. Invalid
    lines are quarantined in ``output/status=rejected`` with their rejection reason. With
    ``strict``, a non-numeric count fails the job.
    """
    require_absent(spark, output)
    parsed = parse_ngrams(read_corpus_lines(spark, corpus, file_format))
    rows = _clear_valid_raw_text(fail_on_bad_count(parsed) if strict else parsed)
    rows = rows.selectExpr("*", "if(reason IS NULL, 'valid', 'rejected') AS status")
    table = save_table(rows, output, partition_by="status")
    return table.filter("status = 'valid'").drop("status", "line", "reason")


def validate_corpus(
    spark: SparkSession, corpus: str, output: str, file_format: str = "text"
) -> DataFrame:
    """Report the lines of a raw corpus that a build would reject.

    Writes and returns ``(line, reason, n_lines)``, with one row per distinct line.
    """
    require_absent(spark, output)
    invalid = rejected(parse_ngrams(read_corpus_lines(spark, corpus, file_format)))
    return save_table(
        invalid.groupBy("line", "reason").agg(*aliased_exprs(n_lines="count(*)")),
        output,
    )


def load_model(
    spark: SparkSession, model_lines: str, output: str, quarantine: str | None = None
) -> DataFrame:
    """Load model text into a table with one probability per trigram."""
    quarantine = quarantine_path(output, quarantine)
    require_absent(spark, output, quarantine)
    valid_lines = quarantine_rejects(
        parse_model_lines(read_lines(spark, model_lines)), quarantine
    )
    return save_table(model_from_lines(valid_lines), output)
