"""Tests that word normalization does not require a shuffle."""

from gramfold.operators.corpus import normalize_words
from gramfold.sources.tables import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.plans import final_plan


def test_normalize_words_does_not_shuffle(spark, as_if_large):
    columns = [
        ["Élan", "ABC", None],
        ["a\u200bb", "", "\ufb01n"],
        ["X", "y", "Z"],
        [1, 2, 3],
    ]
    df = normalize_words(
        create_local_dataframe(spark, "w1 string, w2 string, w3 string, n int", columns)
    )
    assert_same_rows(
        df, [("elan", "ab", "x", 1), ("abc", "", "y", 2), (None, "fin", "z", 3)]
    )
    assert "Exchange" not in final_plan(df)
