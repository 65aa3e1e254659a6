"""Test that rows per task in the yearly series stay bounded as the corpus grows."""

from gramfold.operators.usage import compute_year_series
from gramfold.scale.scratch import materialize
from gramfold.session import overridden
from tests.work import recorded_stages


def test_large_shuffle_read_and_write_stages_use_small_tasks(spark, as_if_large):
    key_exprs = "md5(string(id)) AS w1", "'b' AS w2", "'c' AS w3", "2000 AS year"
    ngrams_df = materialize(
        spark.range(20_000).selectExpr(*key_exprs, "1L AS occurrences"), "rows"
    )
    with overridden(spark, {"spark.gramfold.bytesPerTask": "40000"}):
        with recorded_stages(spark) as stages:
            series_df = compute_year_series(ngrams_df)
    large_stages = [
        stage for stage in stages if max(stage.rows_sent, stage.rows_received) == 20_000
    ]
    assert len(large_stages) == 3 and all(stage.tasks >= 10 for stage in large_stages)
    assert series_df.select("share", "smoothed_share").distinct().collect() == [
        (5e-5, 5e-5)
    ]
