"""Tests that the scaling utilities match naive results and spread hot keys across tasks."""

import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from gramfold.scale.components import connected_components
from gramfold.scale.joins import (
    indexed,
    lookup_join,
    repeated_lookup,
    with_group_aggregates,
)
from gramfold.scale.ordering import number_rows, running_sum, top_k
from gramfold.scale.scratch import materialize, scratch_path, scratch_scope
from gramfold.scale.sizes import (
    estimate_input_bytes,
    is_small,
    materialize_unless_small,
)
from gramfold.session import overridden
from gramfold.sources.tables import save_table, create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.plans import final_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 12,000 rows where 50% have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 1000 END AS key"
    return spark.range(12_000, numPartitions=24).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def table(spark):
    lookup_df = spark.range(0, 300_000, 3).selectExpr(
        "id AS key", "xxhash64(id) AS value"
    )
    return materialize(lookup_df, "table")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("way", ["broadcast", "filtered", "salted"])
def test_lookup_join_matches_standard_join(spark, skewed, table, how, way):
    thresholds = {
        "broadcast": estimate_input_bytes(table),
        "filtered": estimate_input_bytes(skewed),
        "salted": -1,
    }
    with overridden(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: str(thresholds[way]),
            "spark.gramfold.rowsPerSlice": "500",
        },
    ):
        joined_df = lookup_join(skewed, table, ["key"], how)
        plan = final_plan(joined_df)
    assert ("_wanted" in plan, "_slice" in plan) == (
        way == "filtered",
        way != "broadcast",
    )
    assert_same_rows(joined_df, collect_rows(skewed.join(table, "key", how)))


def test_lookup_join_rejects_mismatched_key_types(skewed, table):
    with pytest.raises(TypeError, match="key"):
        lookup_join(skewed, table.selectExpr("CAST(key AS INT) AS key"), ["key"])


def test_salting_spreads_hot_key_with_identical_rows(spark, skewed, as_if_large):
    keys_df = skewed.select("key")
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.gramfold.rowsPerSlice": "250",
    }
    with overridden(spark, settings):
        joined_df = with_group_aggregates(
            keys_df, keys_df, (["key"], {"n": "count(*)"})
        )
        partitions = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("n").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partitions) < 1500


def test_repeated_lookup_shuffles_only_lookup_table(spark, skewed, table, as_if_large):
    with repeated_lookup(skewed, ["key"]) as join_skewed:
        joined_df = join_skewed(table)
        plan = final_plan(joined_df)
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
        assert_same_rows(joined_df, collect_rows(skewed.join(table, "key")))


def test_indexed_table_is_reusable_across_joins(skewed, table, as_if_large):
    with indexed(table, ["key"]) as join_table:
        input_dfs = [skewed, skewed.selectExpr("key + 1 AS key", "id")]
        result_dfs = [join_table(input_df) for input_df in input_dfs]
    for input_df, result_df in zip(input_dfs, result_dfs):
        assert_same_rows(result_df, collect_rows(input_df.join(table, "key", "left")))


def test_aggregate_of_large_table_is_small_only_after_materialization(spark, table):
    summary_df = table.groupBy(expr("key % 5 AS key")).count()
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        assert not is_small(summary_df)
        assert is_small(materialize_unless_small(summary_df, "summary"))
        assert not is_small(materialize_unless_small(table.distinct(), "copy"))


def test_top_k_limits_each_group_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [desc("id")], 2)
    plan = final_plan(top_df)
    assert "Partial" in plan[plan.index("Exchange") :]
    assert sorted(collect_rows(top_df.filter("key = 0"))) == [
        (0, 11_996, 2),
        (0, 11_998, 1),
    ]
    with pytest.raises(ValueError):
        top_k(skewed, ["key"], ["id"], 5000)


def test_number_rows_follows_sort_order(skewed, as_if_large):
    numbered_df = number_rows(skewed.orderBy(desc("id")), "place")
    assert numbered_df.filter("place = 12000 - id").count() == 12_000


def test_running_sum_accumulates_across_range_partitions(skewed, as_if_large):
    expected = []
    for _, group in itertools.groupby(
        sorted(collect_rows(skewed), key=str), key=lambda row: row[0]
    ):
        rows = sorted(group, key=lambda row: -row[1])
        expected += [
            (*row, n) for row, n in zip(rows, itertools.accumulate(r[1] for r in rows))
        ]
    assert_same_rows(
        running_sum(skewed, ["key"], [desc("id")], "id", "so_far"), expected
    )


@pytest.mark.parametrize("task_edges", [0, 600, 2000])
def test_connected_components_of_long_chain_star_and_self_loop(spark, task_edges):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *itertools.pairwise(chain),
        *((2000, n) for n in range(2001, 2300)),
        (5000, 5000),
    ]
    edges_df = create_local_dataframe(spark, "a bigint, b bigint", list(zip(*edges)))
    labels_df = connected_components(edges_df, task_edges)
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_same_rows(
        components_df.drop("component"),
        [(0, 999, 1000), (2000, 2299, 300), (5000, 5000, 1)],
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file_uri, *_ = materialize(spark.range(3), "numbers").inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and spark.conf.get("spark.checkpoint.dir", "") in file_uri
    assert not path.exists()


def test_local_session_does_not_require_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    local_session = SimpleNamespace(conf={}, sparkContext=spark.sparkContext)
    assert (
        save_table(spark.range(3), scratch_path(local_session, "numbers")).count() == 3
    )


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "counts")
