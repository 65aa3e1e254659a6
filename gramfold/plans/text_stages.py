"""A three-stage model build (count, estimate, sort) with intermediate text files.

Each stage can run independently on the previous stage's output. No stage overwrites existing data.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from gramfold.functions.aggregates import scalar_aggregate
from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import StopWords
from gramfold.operators.counts import frequency_classes
from gramfold.operators.estimation import (
    attach_probability,
    class_probability,
    count_corpus,
    sort_model,
)
from gramfold.plans.export import write_model_lines
from gramfold.plans.ingest import quarantine_path, quarantine_rejects
from gramfold.schemas import TRIGRAM
from gramfold.sources.count_records import (
    BIGINT_MAX_DIGITS,
    DEFAULT_MAX_DIGITS,
    format_count_records,
    parse_count_records,
)
from gramfold.sources.filesystem import join, require_absent
from gramfold.sources.model_lines import model_line, parse_model_lines
from gramfold.sources.ngram_lines import drop_malformed, parse_ngrams, read_corpus_lines
from gramfold.sources.single_file import require_concat_support
from gramfold.sources.text import read_lines, write_lines

COUNTS_FOLDER = "counts"
PROBABILITIES_FOLDER = "probabilities"
MODEL_FOLDER = "model"


class StageFailedError(RuntimeError):
    """Raised when a build stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"the {stage} stage failed: {cause}")
        self.stage = stage


def count_stage(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    file_format: str = "sequence",
) -> None:
    """Aggregate raw n-gram records and write the count records to ``output``."""
    require_absent(spark, output)
    ngrams = drop_malformed(parse_ngrams(read_corpus_lines(spark, corpus, file_format)))
    write_lines(format_count_records(count_corpus(ngrams, stop_words, seed)), output)


def estimation_stage(
    spark: SparkSession,
    count_records: str,
    output: str,
    n_total: int | None = None,
    quarantine: str | None = None,
    max_digits: int = DEFAULT_MAX_DIGITS,
    strict: bool = False,
) -> DataFrame:
    """Estimate probabilities from count records and write unsorted model lines, one per B record.

    N defaults to the sum of the B record counts. Returns the written ``(w1, w2, w3, r, p)`` rows.
    With ``strict``, an invalid line fails the stage before any model lines are written.
    """
    quarantine = quarantine_path(output, quarantine)
    require_absent(spark, output, quarantine)
    parsed = parse_count_records(read_lines(spark, count_records), max_digits)
    records = quarantine_rejects(parsed, quarantine, strict)
    # External files may be inconsistent, so summing their counts can overflow 64 bits.
    sum_type = "DECIMAL(28, 0)"
    pairs = records.filter("tag = 'A'").withColumn(
        "r_other", expr(f"CAST(r_other AS {sum_type})")
    )
    trigrams = records.filter("tag = 'B'").selectExpr(*TRIGRAM, "r")
    corpus_size = (
        scalar_aggregate(trigrams, f"sum(CAST(r AS {sum_type}))")
        if n_total is None
        else n_total
    )
    model = attach_probability(
        trigrams, class_probability(frequency_classes(pairs), corpus_size)
    )
    write_lines(model.select(model_line()), output)
    return model.drop("has_class")


def sort_stage(
    spark: SparkSession,
    model_lines: str,
    output: str,
    quarantine: str | None = None,
    single_file: bool = True,
    allow_empty_last_word: bool = False,
    strict: bool = False,
) -> None:
    """Sort model lines by context, then by descending probability.

    Probabilities are compared numerically but keep their original text in the output.
    With ``strict``, an invalid line fails the stage before any model lines are written.
    """
    quarantine = quarantine_path(output, quarantine)
    require_absent(spark, output, quarantine)
    if single_file:
        require_concat_support(spark, output)
    parsed = parse_model_lines(read_lines(spark, model_lines), allow_empty_last_word)
    valid_lines = quarantine_rejects(parsed, quarantine, strict)
    # Equal sort keys go to one task, so salt duplicates with the source partition id to limit skew.
    salted = valid_lines.withColumn("source", spark_partition_id())
    sorted_rows = sort_model(salted, then_by=["p_text", "source"])
    write_model_lines(sorted_rows.select(model_line("p_text")), output, single_file)


def build_sorted_model(
    spark: SparkSession,
    corpus: str,
    output: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    n_total: int | None = None,
    file_format: str = "sequence",
    single_file: bool = True,
) -> str:
    """Run all three stages to build sorted model text from raw n-gram records.

    Each stage writes to its own subdirectory of ``output``. Returns the final stage's path.
    Raises ``StageFailedError`` as soon as a stage fails or rejects a line from the previous stage.
    """
    require_absent(spark, output)
    if single_file:
        require_concat_support(spark, output)
    counts_dir, probs_dir, model_dir = (
        join(output, name)
        for name in (COUNTS_FOLDER, PROBABILITIES_FOLDER, MODEL_FOLDER)
    )
    with _stage("count"):
        count_stage(spark, corpus, counts_dir, stop_words, seed, file_format)
    with _stage("estimation"):
        estimation_stage(
            spark,
            counts_dir,
            probs_dir,
            n_total,
            max_digits=BIGINT_MAX_DIGITS,
            strict=True,
        )
    with _stage("sort"):
        sort_stage(
            spark,
            probs_dir,
            model_dir,
            None,
            single_file,
            allow_empty_last_word=True,
            strict=True,
        )
    return model_dir


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error
