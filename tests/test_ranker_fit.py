"""Tests that the next-word ranker's training cost does not grow with example weights."""

import pytest

from gramfold.learning import logistic, next_word
from gramfold.sources.tables import create_local_dataframe


@pytest.mark.filterwarnings("error::gramfold.learning.convergence.ConvergenceWarning")
def test_fit_converges_in_few_passes_with_large_weights(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 12)
    columns = [[0, 0, 1, 1], [0.0, 1.0, 0.0, 1.0], [9e8, 1e8, 1e8, 9e8]]
    examples_df = create_local_dataframe(
        spark, "x int, label double, weight double", columns
    )
    coefficients = logistic.fit_near(examples_df, {"x": 2.0}, 100)
    assert coefficients == pytest.approx(
        {logistic.INTERCEPT: -2.197225, "x": 4.394449}, abs=1e-4
    )


def test_unseen_contexts_sharing_a_word_aggregate_to_one_example_per_label(
    spark, tmp_path, monkeypatch
):
    label_weights = []

    def fake_fit_near(examples_df, prior, _):
        label_weights.extend(examples_df.select("label", "weight").collect())
        return prior

    monkeypatch.setattr(logistic, "fit_near", fake_fit_near)
    counts_df = spark.sql("SELECT 'a' AS w1, 'b' AS w2, 'c' AS w3, 1L AS r")
    sentences_df = spark.range(50).selectExpr(
        "concat(id, ' b ', if(id < 20, 'c', 'd')) AS text"
    )
    next_word.train(counts_df, sentences_df, tmp_path)
    assert sorted(label_weights) == [(0, 30), (1, 20)]
