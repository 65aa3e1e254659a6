"""Tests that table updates give the same result regardless of batching, replays or failures."""

import pytest

from gramfold.plans.corpus_table import CorpusTable
from gramfold.plans.count_table import CountTable, split_by_arrival_time
from gramfold.plans.settings import SettingsMismatchError
from gramfold.queries.inputs import Inputs
from gramfold.queries.inputs_sql import VALID
from gramfold.queries.releases_sql import APPLY_CORRECTIONS, MERGE_DELIVERIES
from gramfold.sources.filesystem import FileSystem
from gramfold.sources.store import TableStore
from tests.brute_force import select
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def data(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def count_table(spark, data, tmp_path):
    table = CountTable(spark, tmp_path, data.table("stop_words"))
    table.create(data.table("ngram_rows"))
    return table


def test_merge_deduplicates_overlapping_and_replayed_deliveries(
    spark, data, count_table, tmp_path
):
    deliveries_df = data.table("ngram_deliveries")
    count_table.merge(list(split_by_arrival_time(deliveries_df, 3))[1])
    count_table.merge(deliveries_df)
    version = TableStore(spark, tmp_path).current().number
    count_table.merge(deliveries_df)
    count_table.create(data.table("ngram_rows"))
    assert TableStore(spark, tmp_path).current().number == version
    assert_matches_sql(count_table.read(), MERGE_DELIVERIES, data.data_dir)
    invalid_ids = select(
        data.data_dir, f"SELECT record_id FROM deliveries WHERE ({VALID}) IS NOT TRUE"
    )
    assert invalid_ids
    assert_same_rows(count_table.rejected().select("record_id"), invalid_ids)


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(data, count_table):
    def fail_commit(*_):
        raise OSError("connection lost")

    original_rows = collect_rows(count_table.read())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "write_note", fail_commit)
        count_table.merge(data.table("ngram_deliveries"))
    assert_same_rows(count_table.read(), original_rows)
    count_table.merge(data.table("ngram_deliveries"))
    assert_matches_sql(count_table.read(), MERGE_DELIVERIES, data.data_dir)


def test_count_table_rejects_mismatched_seed(spark, data, count_table, tmp_path):
    with pytest.raises(SettingsMismatchError, match="seed"):
        CountTable(spark, tmp_path, data.table("stop_words"), seed=1)


def test_late_arriving_corrections_do_not_overwrite_newer_ones(spark, data, tmp_path):
    corrections_df = data.table("ngram_corrections")
    table = CorpusTable(spark, tmp_path)
    table.create(data.table("ngram_rows"))
    table.apply(corrections_df.filter("issued_at >= TIMESTAMP '2024-03-03 00:00:00Z'"))
    table.compact()
    table.apply(corrections_df)
    assert_matches_sql(table.read(), APPLY_CORRECTIONS, data.data_dir)

    table.compact()
    version = TableStore(spark, tmp_path).current().number
    table.apply(corrections_df)
    table.compact()
    assert TableStore(spark, tmp_path).current().number == version
    assert_matches_sql(table.read(), APPLY_CORRECTIONS, data.data_dir)
    reasons = {row.reason for row in table.rejected().collect()}
    assert reasons == {"null_key", "null_time", "unknown_kind", "bad_count"}
