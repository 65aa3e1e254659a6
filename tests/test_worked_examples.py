"""Test jobs against hand-calculated results on small synthetic tables.

After stop word filtering, the corpus below has N = 10 and three frequency classes::

    count   fold counts equal to it   counts in the other fold   p
    1       3                         1 + 1 + 0                  2 / 30
    2       2                         3 + 0                      3 / 20
    3       1                         2                          2 / 10
"""

from math import log, log2

import pytest

from gramfold.plans.ingest import validate_corpus
from gramfold.queries.catalog import JOBS
from tests import odd_tables
from tests.brute_force import fold
from tests.comparison import assert_same_rows

CAT, COT, CUT, DOG = (("a", "b", word) for word in ("cat", "cot", "cut", "dog"))
X_CAT = ("x", "b", "cat")
THE_DOG = ("the", "b", "dog")
PQR = ("p", "q", "r")
FOLD_COUNTS = {CAT: (2, 3), COT: (1, 1), DOG: (1, 0), X_CAT: (0, 2), THE_DOG: (10, 0)}
P1, P2 = 2 / 30, 3 / 20

LINES = [
    *["a b cat\t2000\t1"] * 2,
    "a b dog extra\t2000\t+2",
    "p q r\t2000\t96",
    "the b cat\t2000\t7",
    "",
    "a b\t2000\t1",
    *["a b c\t2000\tx"] * 2,
    "a b c\t2000\t0",
]


def find_year_in_fold(trigram, target_fold):
    return next(
        year for year in range(2000, 2010) if fold(trigram, year) == target_fold
    )


TABLES = {
    "ngram_rows": [
        (*trigram, find_year_in_fold(trigram, fold_id), count, 1, 1)
        for trigram, counts in FOLD_COUNTS.items()
        for fold_id, count in enumerate(counts)
        if count
    ],
    "ngram_lines": list(enumerate(LINES)),
    "stop_words": [("the",)],
    "count_lines": [
        ("3 B\ta b c",),
        ("1 A\t0 2",),
        ("2 A\t1 1",),
        ("1 A\t0 4",),
        ("1 B",),
    ],
    "model_lines": [("a b cat\t0.5",), ("a b cot 1\t0.25",), ("p q r\t0.25",)],
    "prefix_requests": [
        (1, None, "a", "b", "c"),
        (2, None, "b", None, ""),
        (3, None, "z", "z", ""),
    ],
    "variant_pairs": [
        (1, *CAT, *COT, None),
        (2, *COT, *CUT, None),
        (3, *X_CAT, *X_CAT, None),
    ],
    "heldout_sentences": [
        (n, None, text)
        for n, text in enumerate(["a b cot", "the a b cat", "a b emu b", None], 1)
    ],
}
RANKED_BY_COUNT = [(1, "cat", 0.7), (2, "cot", 0.2), (3, "dog", 0.1)]

EXPECTED = {
    "corpus_total": [(107, 7, 100)],
    "stage_row_counts": [
        ("input", 10),
        ("valid", 5),
        ("kept", 4),
        ("trigrams", 3),
        ("pairs", 3),
        ("count_records", 6),
        ("classes", 2),
    ],
    "count_records_audit": [(3, 1, 1, 4, 3, 0, 1, False)],
    "stop_word_impact": [("the", 1, 10, 1, 10)],
    "stop_word_candidates": [
        ("b", 1, 20, 20 / 60, 5, False),
        ("dog", 2, 11, 11 / 60, 2, False),
        ("the", 3, 10, 10 / 60, 1, True),
        ("a", 4, 8, 8 / 60, 3, False),
        ("cat", 5, 7, 7 / 60, 2, False),
        ("cot", 6, 2, 2 / 60, 1, False),
        ("x", 7, 2, 2 / 60, 1, False),
    ],
    "decade_models": [
        (2000, *CAT, 5, 0.0),
        (2000, *COT, 2, P2),
        (2000, *DOG, 1, P1),
        (2000, *X_CAT, 2, P2),
    ],
    "two_corpus_estimation": [
        (*CAT, 5, 2, 7, 0.0),
        (*COT, 2, 0, 2, 6 / 440),
        (*DOG, 1, 2, 3, 0.0),
        (*X_CAT, 2, 0, 2, 6 / 440),
        (*PQR, 0, 96, 96, 0.0),
    ],
    "estimator_comparison": [
        (1, 3, 2 / 3, 1 / 2, 1.0, 4 / 3, 10 / 221),
        (2, 2, 3 / 2, 3.0, 0.0, 3 / 2, 15 / 221),
        (3, 1, 2.0, None, 2.0, None, 20 / 221),
    ],
    "unseen_trigram_probability": [(10, 6, 6, 3, 0.3, 0.3 / 426)],
    "zero_probability_fallback": [
        (*CAT, 5, 0.5, 15 / 26, True),
        (*COT, 2, P2, 9 / 52, False),
        (*DOG, 1, P1, 1 / 13, False),
        (*X_CAT, 2, P2, 9 / 52, False),
    ],
    "conditional_model": [
        (*CAT, 0.0, False),
        (*COT, 9 / 13, False),
        (*DOG, 4 / 13, False),
        (*X_CAT, 1.0, False),
    ],
    "kneser_ney_model": [
        (*CAT, 0.64375, 9 / 32, 0.4, 1 / 3),
        (*COT, 0.2125, 9 / 32, 0.2, 1 / 3),
        (*DOG, 0.14375, 9 / 32, 0.4, 1 / 3),
        (*X_CAT, 0.775, 3 / 8, 0.4, 1 / 3),
        (*THE_DOG, 0.955, 0.075, 0.4, 1 / 3),
    ],
    "monotone_class_probability": [
        (*CAT, 5, 0.2),
        (*COT, 2, P2),
        (*DOG, 1, P1),
        (*X_CAT, 2, P2),
    ],
    "backoff_suggestions": [
        (1, 1, "cot", 2, P2),
        (1, 2, "dog", 2, P1),
        (1, 3, "cat", 2, 0.0),
        *((2, rank, word, 1, share) for rank, word, share in RANKED_BY_COUNT),
        *((3, rank, word, 0, share) for rank, word, share in RANKED_BY_COUNT),
    ],
    "complete_typed_word": [(1, 1, "cat", 0.5), (1, 2, "cot", 0.25)],
    "heldout_coverage": [
        (outcome, 1, 1, 0.2)
        for outcome in ("stop_word", "scored", "zero", "unseen_word", "unseen_context")
    ],
    "sentence_perplexity": [
        (1, 1, 1 / (0.6 * 9 / 13 + 0.3 * 0.2 + 0.1 * 3 / 14)),
        (2, 1, 1 / (0.3 * 0.7 + 0.1 * 8 / 14)),
        (3, 2, 140.0),
        (4, 0, None),
    ],
    "next_word_accuracy": [
        ("probability", 4, 3, 1, 2, 1 / 3),
        ("count", 4, 3, 1, 2, 3 / 8),
    ],
    "class_calibration": [
        (0, 0, 0.0, 96, 0.96),
        (1, 1, P1, 2, 0.02),
        (2, 2, 0.3, 0, 0.0),
        (5, 1, 0.0, 2, 0.02),
    ],
    "find_spelling_variants": [("a", "b", "cat", "cot", 5, 2, 0.0, P2, True)],
    "variant_groups": [
        (*CAT, 5, *CAT, 3, 7),
        (*COT, 2, *CAT, 3, 7),
        (*CUT, 0, *CAT, 3, 7),
        (*X_CAT, 2, *X_CAT, 1, 2),
    ],
    "pruned_encoded_model": [(*COT, 2, 1, 4, P2), (*X_CAT, 5, 1, 3, P2)],
    "inspect_saved_model": [
        (*CAT, 5, 0.0, 3, True, "no_class", 1, 1),
        (*COT, 2, P2, 1, True, None, 2, 0),
        (*DOG, 1, P1, 2, True, None, 0, 0),
        (*X_CAT, 2, P2, 1, False, None, 1, 0),
    ],
    "model_release_diff": [
        ("a", "b", "cat", "cot", "changed"),
        ("x", "b", None, "cat", "added"),
        ("p", "q", "r", None, "removed"),
    ],
    "mix_models": [
        (*CAT, 0.5, 0.0, 0.25),
        (*COT, 0.25, 9 / 22, 29 / 88),
        (*DOG, 0.0, 2 / 11, 1 / 11),
        (*X_CAT, 0.0, 9 / 22, 9 / 44),
        (*PQR, 0.25, 0.0, 0.125),
    ],
    "context_entropy": [
        ("a", "b", 3, 8, 5 / 8, 5 / 8 * log2(8 / 5) + 7 / 8),
        ("x", "b", 1, 2, 1.0, 0.0),
    ],
    "trigram_collocations": [(*CAT, 5, 5.6, 5 / 5.6)],
    "compare_corpora": [
        (*CAT, 5, 2, 10 * log(55 / 7) + 4 * log(22 / 70), "a"),
        (*PQR, 0, 96, 192 * log(1.1), "b"),
    ],
}

DATED_ROWS = [
    (*CAT, 1998, 4, 1, 1),
    (*CAT, 2001, 41, 2, 2),
    (*DOG, 2001, 20, 1, 1),
    (*DOG, 2005, 20, 1, None),
]
EXPECTED_BY_YEAR = {
    "trigram_year_series": [
        (*CAT, 1998, 4, 1.0, 45 / 65),
        (*CAT, 2001, 41, 41 / 61, 45 / 65),
        (*DOG, 2001, 20, 20 / 61, 20 / 65),
        (*DOG, 2005, 20, 1.0, 1.0),
    ],
    "rising_trigrams": [
        (2000, 1, *DOG, 40, 0, 41 * 4 / 81),
        (2000, 2, *CAT, 41, 4, 8.4 * 4 / 81),
    ],
    "book_concentration_audit": [(*CAT, 45, 41, 20.5, 45 / 85)],
    "compare_corpora": [],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_rows(spark, worked_dir, name):
    assert_same_rows(JOBS[name](spark, worked_dir), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_BY_YEAR)
def test_job_matches_expected_rows_with_year_and_book_data(spark, tmp_path, name):
    data_dir = odd_tables.write(tmp_path, {"ngram_rows": DATED_ROWS})
    assert_same_rows(JOBS[name](spark, data_dir), EXPECTED_BY_YEAR[name])


def test_centrality_converges_to_fixed_point(spark, worked_dir):
    # Each word has a base score of 1 and distributes 0.85 of its score over its outgoing edges.
    b_score = 1 + 2 * 0.85
    scores = {"a": 1, "x": 1, "b": b_score} | {
        word: 1 + 0.85 * b_score * share for _, word, share in RANKED_BY_COUNT
    }
    expected = {word: score / 9.995 for word, score in scores.items()}
    actual = dict(JOBS["word_centrality"](spark, worked_dir).collect())
    assert actual == pytest.approx(expected, abs=1e-5)


def test_validation_reports_distinct_invalid_lines_with_reasons(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("".join(f"{line}\n" for line in LINES))
    assert_same_rows(
        validate_corpus(spark, tmp_path / "corpus.txt", tmp_path / "report"),
        [
            ("", "too_few_fields", 1),
            ("a b\t2000\t1", "too_few_words", 1),
            ("a b c\t2000\tx", "bad_count", 2),
            ("a b c\t2000\t0", "non_positive_count", 1),
        ],
    )
