import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from gramfold.llm import queries
from gramfold.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    build_scale_out_layout,
    place,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, table

NUM_KEYS = 40_000


def collect_shard_assignments(spark, layout):
    assignments = spark.range(NUM_KEYS).select(place(col("id"), layout).alias("place"))
    return assignments.select("place.*").collect()


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        Shard("north", "a", 0, 1),
        Shard("north", "a", 1, 3),
        Shard("north", "b", 2, 2),
        Shard("south", "a", 3, 4),
        Shard("south", "b", 4, 0),
    ]
    counts = Counter(row.shard for row in collect_shard_assignments(spark, layout))
    assert [counts[n] / NUM_KEYS for n in range(5)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4, 0], rel=0.05
    )


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    layout = build_uniform_layout(24)
    reweighted = [layout[0]._replace(weight=3), *layout[1:]]
    moves = [
        (a, b)
        for a, b in zip(
            collect_shard_assignments(spark, layout),
            collect_shard_assignments(spark, reweighted),
        )
        if a != b
    ]
    assert moves
    for before, after in moves:
        level = next(level for level in range(3) if before[level] != after[level])
        assert after[: level + 1] == layout[0][: level + 1]


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    layout = build_uniform_layout(16)
    reweighted = [
        layout[0]._replace(weight=1.5),
        layout[1]._replace(weight=0.5),
        *layout[2:],
    ]
    pairs = zip(
        collect_shard_assignments(spark, layout),
        collect_shard_assignments(spark, reweighted[::-1]),
    )
    assert {(a.rack, b.rack) for a, b in pairs if a != b} == {("rack-0", "rack-0")}


@pytest.mark.parametrize("count", [1, 12, 17])
def test_scale_out_moves_rows_only_to_new_shard(spark, count):
    pairs = zip(
        collect_shard_assignments(spark, build_uniform_layout(count)),
        collect_shard_assignments(spark, build_scale_out_layout(count)),
    )
    assert {after.shard for before, after in pairs if before != after} == {count}


def test_sharding_job_moves_proportional_share_only_to_new_shard(
    spark, as_if_large, tmp_path
):
    docs = [
        *EDGE_CASE_TEXTS,
        *((n, "é") for n in range(100, 8000)),
        *[(77, "a flood")] * 200,
    ]
    result = queries.hash_tree_sharding(
        spark, helpers.write_data_dir(tmp_path, documents=docs)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert_same_rows(result.select("doc_id", "size", "text_crc32", "law"), expected)
    rows = result.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    moved = {
        row.doc_id: row.grown_shard for row in rows if row.grown_shard != row.shard
    }
    assert set(moved.values()) == {16} and len(moved) == pytest.approx(
        7900 / 17, rel=0.15
    )
    assert not helpers.uses_python_udf(result)


def test_writes_shards_as_partition_directories(spark, tmp_path):
    write_shards(
        table(spark, EDGE_CASE_TEXTS),
        build_uniform_layout(4, shards_per_rack=2),
        str(tmp_path / "out"),
    )
    assert (tmp_path / "out/region=region-0/rack=rack-1").is_dir()
    written = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(written.select("doc_id", "text"), EDGE_CASE_TEXTS)
    assert_contiguous_slots(written.collect())


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "a", 0, -1)], [Shard("a", "a", 0)] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        place(col("id"), layout)


def test_handles_conflicting_columns(spark):
    docs = helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    helpers.assert_keeps_columns(
        assign_shards(docs, build_uniform_layout(4)), replaced=["shard", "slot"]
    )
