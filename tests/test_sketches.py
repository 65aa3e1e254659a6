"""Tests that the approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from gramfold.operators import sketches
from gramfold.queries import usage
from gramfold.queries.inputs import Inputs
from gramfold.queries.inputs_sql import DECADE
from tests.brute_force import all_counts, select
from tests.plans import final_plan


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cumulative_distinct_counts(spark, data_dir):
    sql = f"SELECT {DECADE}, w1, w2, w3, occurrences FROM valid_rows WHERE year IS NOT NULL"
    rows = select(data_dir, sql)
    results = usage.approx_distinct_ngrams(spark, data_dir).collect()
    assert sorted(row.decade for row in results) == sorted({row[0] for row in rows})
    for decade, occurrences, *estimates in results:
        trigrams = {row[1:4] for row in rows if row[0] <= decade}
        exact_sets = (
            {w for t in trigrams for w in t},
            {t[:2] for t in trigrams},
            trigrams,
        )
        assert occurrences == sum(row[4] for row in rows if row[0] <= decade)
        assert estimates == pytest.approx(
            [len(ngrams) for ngrams in exact_sets], rel=0.05, abs=2
        )


def test_count_quantiles(spark, data_dir):
    counts = defaultdict(list)
    sql = f"""SELECT {DECADE}, sum(occurrences)::BIGINT FROM kept_rows
              WHERE year IS NOT NULL GROUP BY 1, w1, w2, w3"""
    for decade, count in select(data_dir, sql):
        counts[decade].append(count)
    results = usage.approx_count_quantiles(spark, data_dir).collect()
    levels = (500, 900, 990, 999)
    assert sorted(row[:2] for row in results) == [
        (d, n) for d in sorted(counts) for n in levels
    ]
    for decade, per_mille, size, threshold in results:
        assert size == len(counts[decade]) and threshold in counts[decade]
        assert (
            sum(c < threshold for c in counts[decade]) / size <= (per_mille + 1) / 1000
        )
        assert (
            sum(c <= threshold for c in counts[decade]) / size >= (per_mille - 1) / 1000
        )


def test_count_sketch_never_undercounts_and_rarely_overcounts(spark, data_dir):
    exact_counts = all_counts(data_dir)
    results = usage.sketch_count_lookup(spark, data_dir).collect()
    position_counts = Counter(select(data_dir, "SELECT w1, w2, w3 FROM positions"))
    assert sorted((row[:3], row.n_positions) for row in results) == sorted(
        position_counts.items()
    )
    errors = [r.estimate - exact_counts.get(r[:3], 0) for r in results]
    tolerance = sum(exact_counts.values()) / 1e5
    assert min(errors) >= 0 and sum(e <= tolerance for e in errors) >= 0.99 * len(
        results
    )


def test_saturated_sketch_has_fixed_size_and_never_undercounts(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    sketch_df = sketches.build_count_sketch(inputs.valid_rows(), depth=3, width=16)
    assert sketch_df.count() == 48
    estimates_df = sketches.estimate_counts(inputs.unfiltered_counts(), sketch_df)
    assert estimates_df.filter("estimate < r").isEmpty()


def test_build_count_sketch_shuffles_once_by_cell(spark, small_dir):
    plan = final_plan(
        sketches.build_count_sketch(Inputs(spark, small_dir).valid_rows())
    )
    plan_lines = plan.split("Initial Plan")[0].splitlines()
    (exchange,) = [line for line in plan_lines if "Exchange" in line]
    assert "hashpartitioning(cell" in exchange


def test_membership_filter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    known_trigrams = set(select(data_dir, "SELECT w1, w2, w3 FROM model"))
    results = usage.trigram_membership_filter(
        spark, data_dir, tmp_path / "filter"
    ).collect()
    queried_trigrams = select(data_dir, "SELECT DISTINCT w1, w2, w3 FROM positions")
    assert sorted(row[:3] for row in results) == sorted(queried_trigrams)
    assert all(row.maybe_known for row in results if row[:3] in known_trigrams)
    false_positive_flags = [
        row.maybe_known for row in results if row[:3] not in known_trigrams
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "filter").glob("*.parquet")
    )
    assert stored_bytes <= 4 * len(known_trigrams) + 5000


def test_empty_sketch_and_bloom_filter_report_no_matches(spark, empty_dir):
    empty_df = Inputs(spark, empty_dir).valid_rows()
    query_df = spark.sql("SELECT 'a' AS w1, 'b' AS w2, 'c' AS w3")
    sketch_df = sketches.build_count_sketch(empty_df)
    assert sketches.estimate_counts(query_df, sketch_df).first().estimate == 0
    bloom_filter = sketches.build_membership_filter(empty_df)
    assert (
        sketches.check_membership(query_df, bloom_filter).first().maybe_known is False
    )
