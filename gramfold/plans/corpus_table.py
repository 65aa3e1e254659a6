"""A persisted corpus table that supports upserts and deletes keyed by trigram and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, xxhash64

from gramfold.functions.aggregates import sums
from gramfold.operators.corpus import valid_rows
from gramfold.scale.joins import lookup_join
from gramfold.scale.key_filter import flag_candidate_rows
from gramfold.scale.ordering import top_k
from gramfold.scale.scratch import materialize
from gramfold.scale.sizes import is_small, small_tasks, materialize_unless_small
from gramfold.schemas import TRIGRAM
from gramfold.sources.store import TableStore, Version

_KEY = [*TRIGRAM, "year"]
_COUNTS = ["occurrences", "pages", "books"]

_REJECT_REASON_SQL = """CASE WHEN w1 IS NULL OR w2 IS NULL OR w3 IS NULL OR year IS NULL THEN 'null_key'
                 WHEN issued_at IS NULL THEN 'null_time'
                 WHEN kind IS NULL OR kind NOT IN ('set', 'delete') THEN 'unknown_kind'
                 WHEN kind = 'set' AND coalesce(occurrences, 0) <= 0 THEN 'bad_count'
            END"""


class CorpusTable:
    """A merge-on-read corpus table in ``folder``, with one row per trigram and year.

    The latest correction per key, including tombstones, is stored separately from the base rows.
    Applying a batch therefore does not rewrite the corpus, and a late-arriving correction cannot
    overwrite a newer one. Call ``compact`` when faster reads justify the cost of a rewrite.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)

    def create(self, ngrams: DataFrame) -> None:
        """Write valid rows with a non-null year, summed per key. No-op if already created."""
        if "rows" not in self._store.current():
            base_rows = (
                valid_rows(ngrams)
                .filter("year IS NOT NULL")
                .groupBy(*_KEY)
                .agg(*sums(*_COUNTS))
            )
            with small_tasks(base_rows), self._store.change() as txn:
                txn.replace(
                    "rows",
                    base_rows.selectExpr("*", "CAST(NULL AS BIGINT) AS correction_id"),
                )

    def apply(self, corrections: DataFrame) -> None:
        """Apply corrections with unseen ids, keeping the latest per key (highest id on ties)."""
        snapshot = self._store.current()
        if "applied_ids" in snapshot:
            applied_ids = snapshot.read("applied_ids")
            corrections = lookup_join(
                corrections, applied_ids, ["correction_id"], "left_anti"
            )
            corrections = materialize(corrections, "fresh")
            if corrections.isEmpty():
                return
        validated = corrections.selectExpr("*", f"{_REJECT_REASON_SQL} AS reason")
        candidates = validated.filter("reason IS NULL").drop("reason")
        candidates = candidates.selectExpr("*", f"{snapshot.number + 1} AS version")
        if "winners" in snapshot:
            candidates = candidates.unionByName(snapshot.read("winners"))
        latest = top_k(candidates, _KEY, [desc("issued_at"), desc("correction_id")], 1)
        with self._store.change(corrected_in=snapshot.number + 1) as txn:
            txn.replace("winners", latest.drop("rank"))
            txn.append("rejected", validated.filter("reason IS NOT NULL"))
            txn.append("applied_ids", corrections.select("correction_id"))

    def compact(self) -> None:
        """Merge pending corrections into the base rows so that reads do not need a join."""
        snapshot = self._store.current()
        if _has_pending_corrections(snapshot):
            with self._store.change(compacted_in=snapshot.number + 1) as txn:
                txn.replace("rows", _apply_pending_corrections(snapshot))

    def read(self) -> DataFrame:
        """Return the corrected corpus. ``correction_id`` is null for unmodified rows."""
        snapshot = self._store.current()
        return (
            _apply_pending_corrections(snapshot)
            if _has_pending_corrections(snapshot)
            else snapshot.read("rows")
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined corrections with their rejection ``reason``."""
        return self._store.current().read("rejected")


def _has_pending_corrections(snapshot: Version) -> bool:
    return snapshot.notes.get("corrected_in", 0) > snapshot.notes.get("compacted_in", 0)


def _apply_pending_corrections(snapshot: Version) -> DataFrame:
    """Return the base rows merged with the corrections committed since the last compaction."""
    pending = snapshot.read("winners").filter(
        f"version > {snapshot.notes.get('compacted_in', 0)}"
    )
    base_rows = snapshot.read("rows")
    corrections = materialize_unless_small(pending, "pending")
    unchanged = _exclude_corrected_keys(base_rows, corrections)
    return unchanged.unionByName(
        corrections.filter("kind = 'set'").selectExpr(*base_rows.columns)
    )


def _exclude_corrected_keys(base_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Anti-join the base rows against the corrections, shuffling only rows that may match."""
    if is_small(corrections):
        return base_rows.join(broadcast(corrections), _KEY, "left_anti")
    key_hash = xxhash64(*_KEY).alias("key")
    flagged = flag_candidate_rows(
        base_rows.select("*", key_hash), corrections.select(key_hash), "key"
    )
    unmatched = (
        flagged.filter("wanted")
        .select(base_rows.columns)
        .join(corrections, _KEY, "left_anti")
    )
    return flagged.filter("NOT wanted").select(base_rows.columns).unionByName(unmatched)
