import zlib

import numpy as np
import pyarrow as pa
import pytest

from gramfold.llm import queries
from gramfold.llm.boosting import BoostingParams, fit_boosted_trees
from gramfold.llm.quality import drop_low_quality, fit_quality_model, score_quality
from gramfold.llm.text_statistics import STATISTICS, text_statistics
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_circle_dataset(seed, n_rows):
    features = np.random.default_rng(seed).normal(size=(n_rows, 3))
    return features, (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(float)


def test_boosting_learns_nonlinear_decision_boundary():
    features, labels = make_circle_dataset(2, 2000)
    assert (
        np.mean(
            (
                fit_boosted_trees(*make_circle_dataset(1, 4000)).probabilities(features)
                > 0.5
            )
            == labels
        )
        > 0.97
    )


def test_vectorized_prediction_matches_per_tree_traversal():
    model, (features, _) = fit_boosted_trees(
        *make_circle_dataset(1, 1000)
    ), make_circle_dataset(2, 50)
    for row, probability in zip(features, model.probabilities(features)):
        margin = model.bias
        for split_features, thresholds, leaves in zip(*model[1:]):
            node = 0
            while node < len(split_features):
                node = 2 * node + (
                    2 if row[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(split_features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_warns_when_max_trees_is_reached_before_convergence():
    with pytest.warns(UserWarning, match="not converged"):
        fit_boosted_trees(*make_circle_dataset(1, 1000), BoostingParams(max_trees=2))


def test_text_statistics_match_hand_computed_values():
    stats, *empty_stats = text_statistics(pa.array(["a b c!\nA b c!", None, ""]))
    expected = {
        "words": 6,
        "words_per_line": 3,
        "repeated_words": 3 / 6,
        "repeated_trigrams": 1 / 6,
        "repeated_lines": 1 / 2,
        "upper_case": 1 / 13,
        "exclamations": 2 / 13,
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not np.any(empty_stats)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = dict(helpers.read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_classifier(spark, medium_dir).collect()
    held_out = {row.doc_id for row in rows if row.held_out}
    assert held_out == {
        r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2
    }
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(correct) >= 0.93

    docs = helpers.read_rows(medium_dir, "documents", "doc_id", "text")
    flipped_labels = [
        (n, 1 - label if n in held_out else label) for n, label in labels.items()
    ]
    data_dir = helpers.write_data_dir(
        tmp_path, documents=docs[::-1], labels=flipped_labels
    )
    assert_same_rows(queries.quality_classifier(spark, data_dir), rows)


def test_training_sample_size_is_capped(spark):
    docs = table(
        spark, [(n % 40, helpers.make_random_text(n, n)) for n in range(1, 81)]
    )
    labels = table(spark, [(n, 1) for n in range(1000)], LABELS_SCHEMA)
    assert fit_quality_model(docs, labels, max_training_rows=9).bias == pytest.approx(
        np.log(10)
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = table(spark, EDGE_CASE_TEXTS)
    labels = [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 0),
        (4, 1),
        (4, 0),
        (8, 1),
        (6, 1),
        (99, 0),
    ]
    model = fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert model.bias == pytest.approx(np.log((2.5 + 1) / (1.5 + 1)))
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 < score < 1 for score in scores
    )
    untrained_model = fit_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }


def test_handles_conflicting_columns(spark):
    docs = helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    labels = helpers.with_conflicting_columns(
        table(spark, [(n, 1) for n in range(9)], LABELS_SCHEMA)
    )
    model = fit_quality_model(docs, labels)
    helpers.assert_keeps_columns(score_quality(docs, model), replaced=["score"])
    helpers.assert_keeps_columns(drop_low_quality(docs, model))
