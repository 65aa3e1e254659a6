"""Streaming jobs that update the counts and the model as the corpus grows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gramfold.functions.aggregates import aliased_exprs
from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import StopWords, assign_folds, drop_stopwords
from gramfold.operators.counts import FOLD_SUM_EXPRS, merge_counts, combine_counts
from gramfold.operators.estimation import count_corpus, estimate
from gramfold.plans.settings import counting_settings, require_settings
from gramfold.scale.scratch import materialize
from gramfold.schemas import TRIGRAM
from gramfold.sources.fields import rejected
from gramfold.sources.ngram_lines import drop_malformed, parse_ngrams
from gramfold.sources.store import Draft, TableStore
from gramfold.streaming.runner import deduplicate_stream, stream_into_store


def count_lines(
    lines_df: DataFrame,
    folder: str,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Count a stream of raw n-gram lines into ``folder``, routing malformed ones to ``rejected``.

    Each micro-batch appends only its own counts, so its cost does not grow with the table.
    """
    settings = counting_settings(lines_df.sparkSession, stop_words, seed)
    require_settings(TableStore(lines_df.sparkSession, folder).current(), settings)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        folds_df = assign_folds(
            drop_stopwords(drop_malformed(batch_df), stop_words), seed
        )
        counts_df = folds_df.groupBy(*TRIGRAM).agg(
            *aliased_exprs(**FOLD_SUM_EXPRS, n_lines="count(*)")
        )
        draft.append("counts", counts_df, combine_counts)
        draft.append("rejected", rejected(batch_df))

    parsed_df = parse_ngrams(lines_df).drop("pages", "books")
    return stream_into_store(parsed_df, folder, process_batch, interval, **settings)


def read_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts maintained by ``count_lines``: ``(w1, w2, w3, r0, r1, r, n_lines)``."""
    return merge_counts(*TableStore(spark, folder).current().read_pieces("counts"))


def refresh_model(
    deliveries_df: DataFrame,
    folder: str,
    base_corpus_df: DataFrame,
    stop_words: StopWords,
    seed: int = DEFAULT_SEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a rebuilt model in ``folder`` after every micro-batch that adds to the counts.

    The base corpus is counted on the first run only, and records are deduplicated by ``record_id``.
    Any new count changes N and therefore every probability, so the model is rewritten in full.
    """
    store = TableStore(deliveries_df.sparkSession, folder)
    settings = counting_settings(deliveries_df.sparkSession, stop_words, seed)
    snapshot = store.current()
    require_settings(snapshot, settings)

    def publish_model(counts_df: DataFrame, draft: Draft) -> None:
        draft.replace("counts", counts_df)
        draft.replace(
            "model", estimate(draft.read("counts")).selectExpr(*TRIGRAM, "r", "p")
        )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_counts_df = materialize(count_corpus(batch_df, stop_words, seed), "added")
        if not new_counts_df.isEmpty():
            publish_model(merge_counts(draft.read("counts"), new_counts_df), draft)

    if "model" not in snapshot:
        with store.change(**settings) as initial_draft:
            publish_model(count_corpus(base_corpus_df, stop_words, seed), initial_draft)
    records_df = deliveries_df.selectExpr("record_id", *TRIGRAM, "year", "occurrences")
    return stream_into_store(
        deduplicate_stream(records_df, "record_id"), folder, process_batch, interval
    )


def read_current_model(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest model published by ``refresh_model``: ``(w1, w2, w3, r, p)``."""
    return TableStore(spark, folder).current().read("model")
