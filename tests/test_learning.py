"""Test that fitted models beat baselines on held-out data and handle edge-case or missing input."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gramfold.learning import logistic, next_word
from gramfold.queries.inputs import Inputs
from gramfold.scale.scratch import materialize
from tests.brute_force import all_counts, select, tokens

SENTENCES_QUERY = "FROM heldout_sentences"

pytestmark = pytest.mark.filterwarnings(
    "error::gramfold.learning.convergence.ConvergenceWarning"
)


def report(spark, output_dir):
    return spark.read.parquet(str(output_dir / "report")).first()


def compute_class_mutual_information(bigram_counts, word_to_class):
    joint = Counter()
    left_counts = Counter()
    right_counts = Counter()
    for (w1, w2), n in bigram_counts.items():
        joint[word_to_class[w1], word_to_class[w2]] += n
        left_counts[word_to_class[w1]] += n
        right_counts[word_to_class[w2]] += n
    total = joint.total()
    terms = (
        n * math.log(n * total / left_counts[a] / right_counts[b])
        for (a, b), n in joint.items()
    )
    return sum(terms) / total


def read_held_out_tokens(data_dir):
    return sorted(
        (sentence_id, position, token)
        for sentence_id, _, text in select(data_dir, SENTENCES_QUERY)
        for position, token in enumerate(tokens(text), 1)
        if sentence_id % 5 == 0 and position >= 3
    )


def test_prior_influence_decreases_with_sample_weight(spark):
    train_df = spark.range(4).selectExpr("id % 2 AS x", "double(id DIV 2) AS label")
    coefficients = [
        logistic.fit_near(train_df.withColumn("weight", lit(weight)), {"x": 2.0}, 100)[
            "x"
        ]
        for weight in (1.0, 100.0, 100_000.0)
    ]
    assert coefficients == pytest.approx([2, 1, 0], abs=0.05)


def test_ranker_matches_baseline_without_training_data(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    sentences_df = inputs.table("heldout_sentences")
    ranker = next_word.train(
        inputs.unfiltered_counts(), sentences_df.limit(0), tmp_path
    )
    predictions = (
        next_word.predict(ranker, sentences_df).filter("baseline IS NOT NULL").collect()
    )
    assert predictions and all(row.predicted == row.baseline for row in predictions)
