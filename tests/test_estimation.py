import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gramfold import stop_lists
from gramfold.operators import (
    corpus,
    counts,
    estimation,
    prediction,
    smoothing,
    spelling,
)
from gramfold.queries.estimation import documents_to_model, normalized_word_model
from gramfold.scale.scratch import materialize
from gramfold.schemas import TABLE_SCHEMAS, TRIGRAM
from gramfold.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.comparison import assert_same_rows, collect_rows
from tests.plans import final_plan

ROW_SCHEMA = "w1 string, w2 string, w3 string, year int, occurrences bigint"

# A corpus small enough to estimate by hand: trigram, year, occurrences and fold. N is 21.
WORKED_EXAMPLE_ROWS = [
    ("a b c", 2000, 2, 0),
    ("a b c", 2001, 1, 1),
    ("a b d", 2000, 1, 0),
    ("a b d", 2001, 1, 1),
    ("a b e", 2000, 1, 0),
    ("a b f", 2001, 1, 1),
    ("m n o", 2000, 5, 0),
    ("x y w", 2001, 2, 1),
    ("x y z", 2000, 1, 0),
    ("x y z", 2001, 4, 1),
    ("x y z", 2002, 2, 0),
    ("a the c", 2000, 9, 0),
]


@pytest.fixture(scope="module")
def worked_counts(spark):
    df = spark.createDataFrame(
        [(*w.split(), *rest) for w, *rest in WORKED_EXAMPLE_ROWS],
        f"{ROW_SCHEMA}, fold int",
    )
    return materialize(estimation.count_corpus(df, ["the"]), "counts")


def phrases(df):
    return [" ".join(row) for row in collect_rows(df.select("w1", "w2", "w3"))]


def test_worked_example_frequency_classes(worked_counts):
    assert sorted(collect_rows(estimation.estimate_classes(worked_counts))) == [
        (1, 2, 3, 1, 3, 4 / 105),
        (2, 1, 1, 1, 0, 1 / 42),
        (3, 1, 0, 4, 0, 4 / 21),
        (4, 0, 1, 0, 3, 3 / 21),
        (5, 1, 0, 0, 0, 0.0),
    ]


def test_worked_example_sorted_model(worked_counts):
    assert collect_rows(estimation.sort_model(estimation.estimate(worked_counts))) == [
        ("a", "b", "c", 2, 1, 3, 0.19047619047619047, True),
        ("a", "b", "e", 1, 0, 1, 0.0380952380952381, True),
        ("a", "b", "f", 0, 1, 1, 0.0380952380952381, True),
        ("a", "b", "d", 1, 1, 2, 0.023809523809523808, True),
        ("m", "n", "o", 5, 0, 5, 0.0, True),
        ("x", "y", "w", 0, 2, 2, 0.023809523809523808, True),
        ("x", "y", "z", 3, 4, 7, 0.0, False),
    ]


def test_worked_example_reports(spark, worked_counts):
    model_df = estimation.estimate(worked_counts)
    assert sorted(phrases(prediction.top_next_words(model_df, 1))) == [
        "a b c",
        "m n o",
        "x y w",
    ]

    prefixes_df = spark.createDataFrame(
        [("x", None), ("m", "n"), ("a", "z")], "w1 string, w2 string"
    )
    continuations_df = prediction.lookup_continuations(model_df, prefixes_df)
    assert sorted(phrases(continuations_df)) == ["m n o", "x y w", "x y z"]

    pair_df = spark.createDataFrame(
        [(1, *"xyw", *"xyz", None)], TABLE_SCHEMAS["variant_pairs"]
    )
    assert collect_rows(spelling.compare_variants(model_df, pair_df)) == [
        (1, 2, 7, 1 / 42, 0.0, None, True)
    ]

    expected_zeros = [(*"mno", 5, "no_heldout_mass"), (*"xyz", 7, "no_class")]
    assert_same_rows(smoothing.find_zero_probabilities(model_df), expected_zeros)


def test_explicit_corpus_size_overrides_computed_total_without_overflow(worked_counts):
    classes_df = estimation.estimate_classes(worked_counts, n_total=2**62)
    assert classes_df.filter("r = 1").first().p == 4 / (5 * 2**62)
    with pytest.raises(ValueError, match="positive"):
        estimation.estimate(worked_counts, n_total=0)


def test_words_sort_by_utf16_code_unit_and_probabilities_numerically(spark):
    expected = [
        ("", "x", "y", 0.1),
        ("B", "x", "y", 0.5),
        ("a", "b", "c", 1.5e-5),
        ("a", "b", "d", 9e-6),
        ("a", "b", "\U00010400", 9e-6),
        ("a", "b", "\N{FULLWIDTH LATIN SMALL LETTER A}", 9e-6),
        ("a", "b", "a", 0.0),
        ("a", "c", "a", 0.25),
        ("a b", "a", "a", 0.25),
        ("ספר", "טוב", "מאוד", 2.5e-7),
    ]
    model_df = spark.createDataFrame(
        expected[::-1], "w1 string, w2 string, w3 string, p double"
    )
    assert collect_rows(estimation.sort_model(model_df)) == expected


@pytest.mark.parametrize("as_table", [False, True])
@pytest.mark.parametrize("max_inline", [1, 100])
def test_stop_words_match_whole_words_exactly(spark, monkeypatch, as_table, max_inline):
    monkeypatch.setattr(corpus, "MAX_INLINE_STOP_WORDS", max_inline)
    dropped = ["the b c", "a the c", "a b the", '" a b', "a  b", "a b it's", "a b \\"]
    retained = ["The b c", "a b /", "a b the.", "a other c"]
    df = spark.createDataFrame(
        [phrase.split(" ") for phrase in dropped + retained], TRIGRAM
    )
    words = ["the", '"', None, "the", "", "it's", "\\"]
    stop_words = (
        spark.createDataFrame([(w,) for w in words], "word string")
        if as_table
        else words
    )
    assert sorted(phrases(corpus.drop_stopwords(df, stop_words))) == retained
    flagged_df = corpus.match_stopwords(df, stop_words).filter(corpus.HAS_STOP_WORD)
    assert sorted(phrases(flagged_df)) == sorted(dropped)
    assert corpus.drop_stopwords(df, []).count() == len(dropped + retained)


def test_stop_word_table_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        corpus.stop_word_table(spark, "the")


def test_hebrew_stop_list_has_150_distinct_entries():
    assert len(set(stop_lists.HEBREW)) == len(stop_lists.HEBREW) == 150


words = st.sampled_from(["a", "b", "", "stop", None])
ngram_rows = st.tuples(
    words, words, words, st.none() | st.integers(-2, 5), st.none() | st.integers(-1, 4)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(ngram_rows, min_size=30, max_size=120),
    st.integers(0, 99),
    st.integers(1, 5),
)
def test_model_matches_brute_force_for_any_seed_and_partitioning(
    spark, rows, seed, num_partitions
):
    ngrams_df = spark.createDataFrame(rows, ROW_SCHEMA).repartition(num_partitions)
    model_df = estimation.deleted_estimation(ngrams_df, ["stop"], seed)
    assert_same_rows(
        model_df.drop("has_class"), brute_force.model(rows, ["stop"], seed)
    )


def test_classes_preserve_totals_and_are_symmetric_across_folds(spark, small_dir):
    counts_df = estimation.count_corpus(read_table(spark, small_dir, "ngram_rows"), [])
    counts_df = materialize(counts_df, "counts")
    trigrams = counts_df.collect()
    classes = estimation.estimate_classes(counts_df).collect()
    assert sum(c.r * (c.n0 + c.n1) for c in classes) == sum(t.r for t in trigrams)
    assert sum(c.t01 + c.t10 for c in classes) == sum(
        t.r for t in trigrams if t.r0 and t.r1
    )
    assert all(0 <= c.p <= 1 for c in classes)
    swapped_df = estimation.estimate_classes(
        counts_df.selectExpr("r1 AS r0", "r0 AS r1", "r")
    )
    assert_same_rows(swapped_df.select("r", "p"), [(c.r, c.p) for c in classes])


def test_counting_uses_one_pruned_scan_and_one_shuffle(spark, small_dir):
    tables = (
        read_table(spark, small_dir, name) for name in ("ngram_rows", "stop_words")
    )
    plan = final_plan(estimation.count_corpus(*tables)).split("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan parquet [w1")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "partial_sum" in plan and "PushedFilters: [IsNotNull" in plan
    assert "pages" not in plan and "Python" not in plan


def test_estimation_does_not_shuffle_trigrams(worked_counts):
    plan = final_plan(estimation.estimate(worked_counts))
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("SortMergeJoin", "NestedLoop", "Cartesian")
    )


def test_pivoted_fold_counts_match_trigram_counts(spark, small_dir):
    folds_df = corpus.assign_folds(
        corpus.valid_rows(read_table(spark, small_dir, "ngram_rows"))
    )
    pivoted_df = counts.trigram_counts(counts.fold_counts(folds_df))
    assert_same_rows(pivoted_df, collect_rows(counts.trigram_counts(folds_df)))


def test_normalized_model_matches_brute_force(spark, odd_dir):
    def normalize(word):
        if word is None:
            return None
        decomposed = unicodedata.normalize("NFKD", word)
        return "".join(
            c for c in decomposed if unicodedata.category(c) not in {"Mn", "Cf"}
        ).lower()

    tables = odd_tables.make_rows()
    rows = [(*map(normalize, row[:3]), *row[3:5]) for row in tables["ngram_rows"]]
    expected = brute_force.model(
        rows, [normalize(word) for (word,) in tables["stop_words"]]
    )
    assert "sun" not in {word for row in expected for word in row[:3]}
    assert_same_rows(normalized_word_model(spark, odd_dir), expected)


def test_model_from_documents_has_expected_counts(spark, small_dir):
    model_df = documents_to_model(spark, small_dir)
    assert model_df.selectExpr("count(*)", "sum(r)", "max(r)").first() == (
        41_464,
        50_934,
        119,
    )


def test_power_law_requires_two_classes_with_heldout_mass(spark):
    schema = "w1 string, w2 string, w3 string, r0 bigint, r1 bigint, r bigint"
    counts_df = spark.createDataFrame([(*"abc", 3, 3, 6), (*"abd", 1, 0, 1)], schema)
    fitted_df = smoothing.apply_power_law(counts_df, smoothing.fit_power_law(counts_df))
    assert_same_rows(fitted_df, [(*"abc", 6, None), (*"abd", 1, None)])
