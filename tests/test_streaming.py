"""Tests that each streaming job matches the batch result across restarts and crashes."""

import os
import random
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gramfold.queries.inputs import Inputs
from gramfold.schemas import TABLE_SCHEMAS
from gramfold.sources.filesystem import FileSystem
from gramfold.sources.store import TableStore
from gramfold.streaming import corpus, deliveries, requests
from gramfold.streaming.runner import read_line_stream, read_row_stream
from tests import brute_force, odd_tables
from tests.comparison import assert_same_rows
from tests.plans import final_plan

ROWS = odd_tables.make_rows()
STOP_WORDS = [word for (word,) in ROWS["stop_words"]]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


@pytest.fixture
def feed(spark, tmp_path):
    """Stream shuffled rows in three files, injecting a failure before and after a commit.

    The second and third files are backfills: each has an mtime 30 days before the previous one.
    """
    original_commit = FileSystem.write_note

    def fail_before_commit(*_):
        raise OSError("lost before the commit")

    def fail_after_commit(*args):
        original_commit(*args)
        raise OSError("lost after the commit")

    def run(rows, table_name, start_query):
        rows, input_dir = random.Random(0).sample(rows, len(rows)), tmp_path / "inbox"
        input_dir.mkdir()
        for index, failing_commit in enumerate(
            (None, fail_before_commit, fail_after_commit)
        ):
            if table_name:
                odd_tables.write_table(
                    input_dir / f"{index}.parquet", table_name, rows[index::3]
                )
                stream = read_row_stream(spark, input_dir, TABLE_SCHEMAS[table_name])
            else:
                text = "".join(f"{line}\n" for line in rows[index::3])
                (input_dir / f"{index}.txt").write_text(text, "utf-8")
                stream = read_line_stream(spark, input_dir)
            mtime = time.time() - timedelta(days=30 * index).total_seconds()
            os.utime(next(input_dir.glob(f"{index}.*")), (mtime, mtime))
            if failing_commit:
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(FileSystem, "write_note", failing_commit)
                    with pytest.raises(StreamingQueryException, match="the commit"):
                        start_query(stream).awaitTermination()
            start_query(stream).awaitTermination()

    return run


@pytest.fixture(scope="module")
def published(odd_dir):
    return brute_force.select(odd_dir, "SELECT w1, w2, w3, p FROM published")


def test_line_counts(spark, feed, folder):
    rows = [
        (("a", "b", w3), 2000 + n % 7, n)
        for n in range(1, 30)
        for w3 in ("c", "d", "the")
    ]
    # Synthetic malformed lines.
    malformed_lines = ["", "a b\t2000\t1", "a b c\t2000\t0"]
    lines = [
        f"{' '.join(words)}\t{year}\t{n}" for words, year, n in rows
    ] + malformed_lines
    feed(lines, None, lambda stream: corpus.count_lines(stream, folder, STOP_WORDS))

    fold_counts = defaultdict(lambda: [0, 0])
    for words, year, n in rows:
        fold_counts[words][brute_force.fold(words, year)] += n
    expected = [
        (*words, *r, sum(r), 29)
        for words, r in fold_counts.items()
        if "the" not in words
    ]
    assert_same_rows(corpus.read_current_counts(spark, folder), expected)
    rejected_df = TableStore(spark, folder).current().read("rejected")
    assert_same_rows(rejected_df.select("line"), [(line,) for line in malformed_lines])


def test_model_refresh_counts_base_corpus_once(spark, feed, folder, odd_dir):
    base_df = Inputs(spark, odd_dir).table("ngram_rows")
    base_iter = iter([base_df])

    def start_query(stream):
        unreadable_df = base_df.filter(
            "raise_error('the base corpus was read again') IS NULL"
        )
        return corpus.refresh_model(
            stream, folder, next(base_iter, unreadable_df), STOP_WORDS
        )

    feed(ROWS["ngram_deliveries"], "ngram_deliveries", start_query)
    rows = [row[:5] for row in ROWS["ngram_rows"]] + [
        r[4:9] for r in set(ROWS["ngram_deliveries"])
    ]
    assert_same_rows(
        corpus.read_current_model(spark, folder), brute_force.model(rows, STOP_WORDS)
    )


def test_hourly_metrics(spark, feed, folder):
    records = ROWS["ngram_deliveries"]
    feed(
        records,
        "ngram_deliveries",
        lambda stream: deliveries.monitor_deliveries(stream, folder),
    )

    hourly_metrics = defaultdict(list)
    for _, library, counted_at, arrived_at, w1, w2, w3, _, n, _, _ in set(records):
        if counted_at:
            is_valid = None not in (w1, w2, w3, n) and n > 0
            metrics = (
                1,
                not is_valid,
                arrived_at - counted_at > timedelta(hours=1),
                n if is_valid else 0,
            )
            hourly_metrics[
                counted_at.replace(minute=0, tzinfo=None), library or "unknown"
            ].append(metrics)
    expected = [
        (*key, *map(sum, zip(*metrics))) for key, metrics in hourly_metrics.items()
    ]
    assert_same_rows(deliveries.read_hourly_metrics(spark, folder), expected)


def test_each_request_is_answered_exactly_once(spark, feed, folder, odd_dir, published):
    model_df = Inputs(spark, odd_dir).published_model()
    request_rows = ROWS["prefix_requests"]
    feed(
        request_rows,
        "prefix_requests",
        lambda stream: requests.serve_requests(stream, folder, model_df),
    )

    expected = []
    for request_id, _, w1, w2, _ in set(request_rows):
        candidates = [row for row in published if row[0] == w1 and w2 in (None, row[1])]
        best = min(
            candidates, key=lambda row: (-row[3], row[1], row[2]), default=[None] * 4
        )
        expected.append((request_id, *best[1:]))
    assert_same_rows(requests.answers(spark, folder), expected)


def test_daily_misses(spark, feed, folder, odd_dir, published):
    single_request_day = odd_tables.START + timedelta(days=9)
    request_rows = [
        *ROWS["prefix_requests"],
        (999, single_request_day, "never", "seen", None),
    ]
    model_df = Inputs(spark, odd_dir).published_model()
    feed(
        request_rows,
        "prefix_requests",
        lambda stream: requests.track_misses(stream, folder, model_df, k=4),
    )

    covered_contexts = {row[:2] for row in published if row[3] > 0}
    misses_by_day = defaultdict(Counter)
    for _, requested_at, w1, w2, _ in set(request_rows):
        if None not in (requested_at, w1, w2) and (w1, w2) not in covered_contexts:
            misses_by_day[requested_at.date()][w1, w2] += 1
    expected = [
        (day, rank, *context, misses[context])
        for day, misses in misses_by_day.items()
        for rank, context in enumerate(
            sorted(misses, key=lambda c: (-misses[c], c))[:4], 1
        )
    ]
    assert_same_rows(requests.read_daily_misses(spark, folder), expected)


def test_running_stream_deduplicates_burst_of_identical_records(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    table_name = "ngram_deliveries"
    input_dir.mkdir()
    record = (
        7,
        "north",
        odd_tables.START,
        odd_tables.START,
        "a",
        "b",
        "c",
        2000,
        5,
        1,
        1,
    )
    odd_tables.write_table(input_dir / "flood.parquet", table_name, [record] * 25_000)
    stream = read_row_stream(spark, input_dir, TABLE_SCHEMAS[table_name])
    query = deliveries.monitor_deliveries(stream, folder, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    metrics_df = deliveries.read_hourly_metrics(spark, folder).drop("hour_start")
    assert_same_rows(metrics_df, [("north", 1, 0, 0, 5)])
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_only_recent_models_are_retained_and_noop_batches_skip_writes(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    table_name = "ngram_deliveries"
    (input_dir / "nested").mkdir(parents=True)
    (folder / "data/of-an-earlier-run").mkdir(parents=True)
    base_df = spark.createDataFrame([], TABLE_SCHEMAS["ngram_rows"])
    stream = read_row_stream(spark, input_dir, TABLE_SCHEMAS[table_name])
    query = corpus.refresh_model(
        stream, folder, base_df, STOP_WORDS, interval="0 seconds"
    )

    def ingest(file_name, record_id, word):
        record = (
            record_id,
            "north",
            None,
            odd_tables.START,
            "a",
            "b",
            word,
            record_id,
            1,
            1,
            1,
        )
        odd_tables.write_table(tmp_path / file_name, table_name, [record])
        (tmp_path / file_name).rename(input_dir / "nested" / file_name)
        query.processAllAvailable()
        return sorted(path.name for path in (folder / "data").iterdir())

    try:
        for index in range(10):
            retained_dirs = ingest(f"{index}.parquet", index, "c")
        assert (
            ingest("repeat.parquet", 9, "c")
            == ingest("stopped.parquet", 10, "the")
            == retained_dirs
        )
    finally:
        query.stop()
    assert [name.split("-")[0] for name in retained_dirs] == [
        "counts",
        "counts",
        "model",
        "model",
        "of",
    ]
    assert corpus.read_current_model(spark, folder).first().r == 10


def test_track_misses_prunes_partitions_to_batch_days(
    spark, tmp_path, folder, monkeypatch
):
    reads, original_on_days = [], requests._on_days

    def spy_on_days(misses_df, days):
        filtered_df = original_on_days(misses_df, days)
        reads.append((final_plan(filtered_df), filtered_df.count()))
        return filtered_df

    monkeypatch.setattr(requests, "_on_days", spy_on_days)
    model_df = spark.createDataFrame([], "w1 string, w2 string, w3 string, p double")
    input_dir = tmp_path / "inbox"
    table_name = "prefix_requests"
    input_dir.mkdir()
    for batch_id, days in enumerate([(0, 1, 2), (1,)]):
        request_rows = [
            (10 * batch_id + n, odd_tables.START + timedelta(n), "a", "b", None)
            for n in days
        ]
        odd_tables.write_table(
            input_dir / f"{batch_id}.parquet", table_name, request_rows
        )
        stream = read_row_stream(spark, input_dir, TABLE_SCHEMAS[table_name])
        requests.track_misses(stream, folder, model_df).awaitTermination()
    plan, n_rows = reads[-1]
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert n_rows == 2 and scans
    assert all("2024-03-02" in line.split("PartitionFilters:")[1] for line in scans)
    ranking = requests.read_daily_misses(spark, folder).collect()
    assert sorted(row.n_misses for row in ranking) == [1, 1, 2]
