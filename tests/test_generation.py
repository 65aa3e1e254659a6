import math
from collections import defaultdict

import pytest

from gramfold.operators.generation import find_best_phrases, sample_phrases
from gramfold.queries.prediction import best_phrase_completion
from tests.brute_force import select
from tests.comparison import assert_same_rows


def check_against_brute_force(spark, data_dir):
    transitions = defaultdict(dict)
    sql = "SELECT w1, w2, w3, p / sum(p) OVER (PARTITION BY w1, w2) FROM model WHERE p > 0"
    for w1, w2, w3, weight in select(data_dir, sql):
        transitions[w1, w2][w3] = weight

    def score_paths(context, depth):
        yield 0, 1.0
        for word, weight in transitions.get(context, {}).items() if depth else ():
            yield from (
                (n + 1, weight * p)
                for n, p in score_paths((context[1], word), depth - 1)
            )

    completions = best_phrase_completion(spark, data_dir).collect()
    expected_contexts = transitions.keys() & select(
        data_dir, "SELECT w1, w2 FROM requests"
    )
    assert sorted((row.w1, row.w2) for row in completions) == sorted(expected_contexts)
    for row in completions:
        assert (row.n_words, row.probability) == pytest.approx(
            max(score_paths((row.w1, row.w2), 5))
        )
        path = [row.w1, row.w2, *row.words]
        weights = [transitions[a, b][c] for a, b, c in zip(path, path[1:], path[2:])]
        assert (len(weights), math.prod(weights)) == pytest.approx(
            (row.n_words, row.probability)
        )


def test_best_phrases_on_book_tables(spark, small_dir):
    check_against_brute_force(spark, small_dir)


def test_best_phrases_on_edge_cases_with_salted_joins(spark, odd_dir, as_if_large):
    check_against_brute_force(spark, odd_dir)


def test_best_phrases_prefer_length_over_probability_and_allow_cycles(spark):
    rows = [(*"aab", 0.9), (*"aaa", 0.1), (*"xyz", 0.0)]
    model_df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, p double")
    assert_same_rows(
        find_best_phrases(model_df, model_df, 3),
        [("a", "a", 3, 0.009, ["a", "a", "b"])],
    )


def test_words_are_sampled_in_proportion_to_counts(spark):
    rows = [
        ("a", "b", "rare", 10**12),
        ("a", "b", "usual", 3 * 10**12),
        ("a", "b", "never", 1),
    ]
    counts_df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, r bigint")
    requests_df = spark.range(4000).selectExpr(
        "id AS request_id", "'a' AS w1", "'b' AS w2"
    )
    sample_counts = dict(
        sample_phrases(counts_df, requests_df, max_words=2)
        .groupBy("word")
        .count()
        .collect()
    )
    assert sample_counts == pytest.approx({"rare": 1000, "usual": 3000}, abs=100)
