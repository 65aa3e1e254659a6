"""Test that reads avoid a full corpus shuffle when corrections are too large to broadcast."""

from gramfold.plans.corpus_table import CorpusTable
from tests.work import recorded_stages


def test_read_shuffles_only_correction_candidates(spark, tmp_path, as_if_large):
    key = "string(id) AS w1", "'b' AS w2", "'c' AS w3", "2000 AS year"
    corpus_df = spark.range(5000).selectExpr(
        *key, "1L AS occurrences", "1L AS pages", "1L AS books"
    )
    deletions_df = corpus_df.filter("int(w1) < 50").selectExpr(
        "*",
        "bigint(w1) AS correction_id",
        "timestamp_seconds(0) AS issued_at",
        "'delete' AS kind",
    )
    table = CorpusTable(spark, tmp_path)
    table.create(corpus_df)
    table.apply(deletions_df)
    with recorded_stages(spark) as stages:
        assert sorted(int(row.w1) for row in table.read().collect()) == list(
            range(50, 5000)
        )
    assert 0 < sum(stage.rows_sent for stage in stages) < 500
