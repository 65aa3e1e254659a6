"""A checkpointed model build that resumes after a failure and skips completed steps."""

from pyspark.sql import DataFrame, SparkSession

from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import StopWords
from gramfold.operators.estimation import count_corpus, estimate
from gramfold.plans.settings import counting_settings, require_settings
from gramfold.sources.ngram_lines import drop_malformed, parse_ngrams, read_corpus_lines
from gramfold.sources.store import TableStore


def checkpoint_counts(
    spark: SparkSession,
    corpus: str,
    folder: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    file_format: str = "sequence",
) -> DataFrame:
    """Return the count table checkpointed in ``folder``, computing it only if it is missing.

    Only committed counts are reused. Uncommitted output from an interrupted run is ignored and
    recomputed. Raises ``SettingsMismatchError`` if the checkpoint was built with a different
    corpus, seed or stop-word list.
    """
    store = TableStore(spark, folder)
    settings = {"corpus": str(corpus), **counting_settings(spark, stop_words, seed)}
    snapshot = store.current()
    require_settings(snapshot, settings)
    if "counts" not in snapshot:
        ngrams = drop_malformed(
            parse_ngrams(read_corpus_lines(spark, corpus, file_format))
        )
        with store.change(**settings) as snapshot:
            snapshot.replace("counts", count_corpus(ngrams, stop_words, seed))
    return snapshot.read("counts")


def build_model(
    spark: SparkSession,
    corpus: str,
    folder: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    n_total: int | None = None,
    file_format: str = "sequence",
) -> DataFrame:
    """Build the model table, or resume an interrupted build.

    The corpus is not read if counts are checkpointed, and rerunning a successful build writes
    nothing. Returns the saved ``(w1, w2, w3, r0, r1, r, p)`` table.
    """
    counts = checkpoint_counts(spark, corpus, folder, stop_words, seed, file_format)
    store = TableStore(spark, folder)
    snapshot = store.current()
    require_settings(snapshot, {"n_total": n_total})
    if "model" not in snapshot:
        with store.change(n_total=n_total) as snapshot:
            snapshot.replace("model", estimate(counts, n_total).drop("has_class"))
    return snapshot.read("model")
