"""Streaming jobs that serve prefix lookups from a published model and track lookup misses.

On its first run, each job saves the subset of the model it needs to its own store, so a restart
resumes with the same model. Use a new directory for a new model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, desc, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from gramfold.functions.aggregates import sums
from gramfold.functions.time import utc_date
from gramfold.operators.prediction import answer_requests, build_best_answers
from gramfold.scale.joins import lookup_join
from gramfold.scale.ordering import top_k
from gramfold.schemas import CONTEXT
from gramfold.sources.store import Draft, TableStore
from gramfold.streaming.runner import deduplicate_stream, stream_into_store

_DAY = ["request_date"]

# A micro-batch with more distinct days than this scans every partition of the misses table.
_MAX_LISTED_DAYS = 1000


def _save_if_absent(folder: str, table: str, df: DataFrame) -> None:
    store = TableStore(df.sparkSession, folder)
    if table not in store.current():
        with store.change() as draft:
            draft.replace(table, df)


def serve_requests(
    requests: DataFrame, folder: str, model: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each request's most likely continuation to ``answers``, once per ``request_id``."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append("answers", answer_requests(draft.read("best"), batch_df))

    _save_if_absent(folder, "best", build_best_answers(model))
    deduplicated_df = deduplicate_stream(
        requests.selectExpr("request_id", *CONTEXT), "request_id"
    )
    return stream_into_store(deduplicated_df, folder, process_batch, interval)


def answers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the answers written by ``serve_requests``: ``(request_id, answer_w2, answer_w3, p)``."""
    return TableStore(spark, folder).current().read("answers")


def _aggregate_misses(misses: DataFrame) -> DataFrame:
    return misses.groupBy(*_DAY, *CONTEXT).agg(*sums("n_misses"))


def _on_days(misses: DataFrame, days: DataFrame) -> DataFrame:
    """Filter misses to ``days``, using date literals where possible to enable partition pruning."""
    epoch_days = [
        day for (day,) in days.select(unix_date(*_DAY)).take(_MAX_LISTED_DAYS + 1)
    ]
    if len(epoch_days) > _MAX_LISTED_DAYS:
        return lookup_join(misses, days, _DAY, "left_semi")
    return misses.filter(
        col(*_DAY).isin([date_from_unix_date(lit(day)) for day in epoch_days])
    )


def track_misses(
    requests: DataFrame,
    folder: str,
    model: DataFrame,
    k: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each UTC day's ``k`` most requested contexts that have no continuation with ``p > 0``.

    Each micro-batch reads and re-ranks only the days it has requests for, regardless of their age.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        unmatched_df = lookup_join(
            batch_df, draft.read("usable_contexts"), CONTEXT, "left_anti"
        )
        new_misses_df = _aggregate_misses(
            unmatched_df.selectExpr("*", "1L AS n_misses")
        )
        draft.append(
            "misses", new_misses_df, _aggregate_misses, partition_by="request_date"
        )
        days_df = batch_df.selectExpr(*_DAY).distinct()
        totals_df = _aggregate_misses(_on_days(draft.read("misses"), days_df))
        ranking_df = top_k(totals_df, _DAY, [desc("n_misses"), *CONTEXT], k)
        if "ranking" in draft:
            unchanged_df = lookup_join(
                draft.read("ranking"), days_df, _DAY, "left_anti"
            )
            ranking_df = ranking_df.unionByName(unchanged_df)
        draft.replace(
            "ranking", ranking_df.selectExpr(*_DAY, "rank", *CONTEXT, "n_misses")
        )

    _save_if_absent(
        folder, "usable_contexts", model.filter("p > 0").selectExpr(*CONTEXT).distinct()
    )
    valid_df = requests.dropna(subset=["requested_at", *CONTEXT])
    dated_df = valid_df.select(
        "request_id", utc_date("requested_at").alias(*_DAY), *CONTEXT
    )
    return stream_into_store(
        deduplicate_stream(dated_df, "request_id"), folder, process_batch, interval
    )


def read_daily_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ranking written by ``track_misses``: ``(request_date, rank, w1, w2, n_misses)``."""
    return TableStore(spark, folder).current().read("ranking")
