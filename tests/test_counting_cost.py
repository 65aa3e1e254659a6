"""Test that counting parallelism scales with input size to avoid spills."""

from gramfold.queries.estimation import documents_to_model
from gramfold.session import overridden
from tests.work import recorded_stages


def test_trigram_counting_parallelism_scales_with_input_size(
    spark, tmp_path, as_if_large
):
    text_expr = "concat_ws(' ', md5(string(id)), id + 1, id + 2) AS text"
    spark.range(20_000).selectExpr("id AS doc_id", text_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with overridden(spark, {"spark.gramfold.bytesPerTask": "50000"}):
        with recorded_stages(spark) as stages:
            model_df = documents_to_model(spark, tmp_path)
    assert model_df.count() == 20_000
    # Documents are also repartitioned across cores; exclude that stage by its shuffle output.
    final_stages = [
        stage
        for stage in stages
        if stage.rows_received == 20_000 and not stage.rows_sent
    ]
    assert final_stages and all(stage.tasks >= 10 for stage in final_stages)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
