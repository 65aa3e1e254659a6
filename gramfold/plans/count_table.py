"""A persisted count table that merges deliveries incrementally, without a full recount."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from gramfold.functions.draws import DEFAULT_SEED
from gramfold.operators.corpus import StopWords, invalid_rows
from gramfold.operators.counts import merge_counts, combine_counts
from gramfold.operators.estimation import count_corpus
from gramfold.plans.settings import counting_settings, require_settings
from gramfold.scale.joins import lookup_join
from gramfold.scale.scratch import materialize
from gramfold.sources.store import TableStore


class CountTable:
    """An incrementally updated trigram count table in ``folder``.

    Fold assignment depends only on the row itself, so counts are additive. A merge therefore
    appends only the batch's counts, and commits them atomically with the processed record ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords,
        seed: int = DEFAULT_SEED,
    ):
        self._store = TableStore(spark, folder)
        self._stop_words, self._seed = stop_words, seed
        self._settings = counting_settings(spark, stop_words, seed)
        require_settings(self._store.current(), self._settings)

    def create(self, ngrams: DataFrame) -> None:
        """Compute and store the base corpus counts. No-op if they already exist."""
        if not self._store.current().notes.get("has_base"):
            counts = count_corpus(ngrams, self._stop_words, self._seed)
            with self._store.change(has_base=True, **self._settings) as txn:
                txn.append(
                    "counts", counts.selectExpr("*", "0L AS added"), combine_counts
                )

    def merge(self, deliveries: DataFrame) -> None:
        """Deduplicate by ``record_id`` and merge unseen records, quarantining invalid ones."""
        snapshot = self._store.current()
        new_records = deliveries.dropDuplicates(["record_id"])
        if "merged_ids" in snapshot:
            merged_ids = snapshot.read("merged_ids")
            new_records = lookup_join(
                new_records,
                merged_ids,
                ["record_id"],
                "left_anti",
                keys_from=deliveries,
            )
        new_records = materialize(new_records, "fresh")
        if new_records.isEmpty():
            return
        counts = count_corpus(new_records, self._stop_words, self._seed)
        with self._store.change(**self._settings) as txn:
            txn.append("counts", counts.selectExpr("*", "r AS added"), combine_counts)
            txn.append("rejected", invalid_rows(new_records))
            txn.append("merged_ids", new_records.select("record_id"))

    def read(self) -> DataFrame:
        """Return one row per trigram, with ``status`` and ``added`` (the merged part of ``r``)."""
        status_sql = "CASE added WHEN 0 THEN 'unchanged' WHEN r THEN 'inserted' ELSE 'updated' END"
        counts = merge_counts(*self._store.current().read_pieces("counts"))
        return counts.selectExpr("*", f"{status_sql} AS status")

    def rejected(self) -> DataFrame:
        """Return the quarantined records with their rejection ``reason``."""
        return self._store.current().read("rejected")


def split_by_arrival_time(deliveries: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split deliveries into consecutive, equal-length windows of ``arrived_at``."""
    arrival_sql = "unix_micros(arrived_at)"
    min_micros, max_micros = deliveries.selectExpr(
        f"min({arrival_sql})", f"max({arrival_sql})"
    ).first()
    if min_micros is not None:
        window_micros = (max_micros - min_micros) // n_batches + 1
        for start in range(min_micros, max_micros + 1, window_micros):
            bounds = f"timestamp_micros({start}) AND timestamp_micros({start + window_micros - 1})"
            yield deliveries.filter(f"arrived_at BETWEEN {bounds}")
