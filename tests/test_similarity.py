import itertools
import random
from collections import defaultdict

import pytest

from gramfold.operators import edit_neighbours, similarity
from gramfold.queries import usage
from gramfold.sources.tables import create_local_dataframe
from tests.brute_force import all_counts
from tests.comparison import assert_same_rows


def check_neighbours(neighbours_df, trigrams, guarantee):
    predecessors = defaultdict(set)
    for w1, w2, w3 in trigrams:
        predecessors[w2].add(w1)
        predecessors[w3].add(w2)
    eligible = {
        word: tokens for word, tokens in predecessors.items() if len(tokens) >= 5
    }
    actual = defaultdict(dict)
    for word, neighbour, score in neighbours_df.collect():
        assert neighbour not in actual[word]
        actual[word][neighbour] = score
    assert actual and actual.keys() <= eligible.keys()
    for word, tokens in eligible.items():
        jaccard = {
            w: len(tokens & s) / len(tokens | s)
            for w, s in eligible.items()
            if w != word
        }
        top_scores = sorted(
            (score for score in jaccard.values() if score >= 0.2), reverse=True
        )[:5]
        assert all(score == jaccard[w] >= 0.2 for w, score in actual[word].items())
        for score, expected in zip(
            sorted(actual[word].values(), reverse=True), top_scores, strict=True
        ):
            assert score >= guarantee * expected


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_similar_words_meet_approximation_guarantee(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    check_neighbours(usage.similar_words(spark, data_dir), all_counts(data_dir), 0.9)


def create_trigram_df(spark, trigrams):
    df = create_local_dataframe(
        spark, "w1 string, w2 string, w3 string", list(zip(*trigrams))
    )
    return df.selectExpr("*", "1L AS occurrences")


def test_exact_similarity_search_with_small_chunks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(similarity, "_TOKENS_PER_PIECE", 4)
    monkeypatch.setattr(similarity, "_WORDS_PER_PIECE", 3)
    rng = random.Random(5)
    weights = [1 / rank for rank in range(1, 61)]
    trigrams = [
        ("start", f"p{token}", f"w{word}")
        for word in range(120)
        for token in rng.choices(range(60), weights, k=rng.choice([6, 9, 20, 60]))
    ]
    check_neighbours(
        similarity.find_similar_words(create_trigram_df(spark, trigrams), guarantee=1),
        trigrams,
        1,
    )


def test_search_is_subquadratic_with_hot_predecessors_and_duplicate_sets(
    spark, monkeypatch
):
    duplicate_set_trigrams = [
        ("start", f"p{token}", f"copy{n}") for n in range(500) for token in range(8)
    ]
    hot_token_trigrams = [
        ("start", token, f"w{n}")
        for n in range(500)
        for token in ("hot", "warm", f"a{n}", f"b{n}", f"c{n // 2}")
    ]
    pair_counts = []
    original_similarities = similarity._similarities

    def spy_similarities(pairs_df, postings_df):
        pair_counts.append(pairs_df.count())
        return original_similarities(pairs_df, postings_df)

    monkeypatch.setattr(similarity, "_similarities", spy_similarities)
    trigrams = duplicate_set_trigrams + hot_token_trigrams
    check_neighbours(
        similarity.find_similar_words(create_trigram_df(spark, trigrams)), trigrams, 0.9
    )
    assert sum(pair_counts) < 60 * 1000


def generate_zipf_trigrams(n_words):
    rng = random.Random(6)
    cum_weights = list(itertools.accumulate(1 / n for n in range(1, n_words)))
    return [
        ("start", f"p{token}", f"w{word}")
        for word in range(n_words)
        for token in rng.choices(range(n_words - 1), cum_weights=cum_weights, k=20)
    ]


def test_candidate_pairs_grow_linearly_with_vocabulary_size(spark, monkeypatch):
    candidate_counts = []
    find_candidates = similarity._meetings

    def spy_find_candidates(probes_df, index_df):
        candidate_counts.append(find_candidates(probes_df, index_df).count())
        return find_candidates(probes_df, index_df)

    monkeypatch.setattr(similarity, "_meetings", spy_find_candidates)
    trigrams = generate_zipf_trigrams(2000)
    check_neighbours(
        similarity.find_similar_words(create_trigram_df(spark, trigrams)), trigrams, 0.9
    )
    similarity.find_similar_words(
        create_trigram_df(spark, generate_zipf_trigrams(4000))
    )
    assert candidate_counts[1] <= 2.5 * candidate_counts[0]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("chunk", [2, 3, 64])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(edit_neighbours, "_CHUNK", chunk)
    alphabet = "a\U00010400"
    words = [
        "".join(w) for n in range(1, 7) for w in itertools.product(alphabet, repeat=n)
    ]
    trigrams = [("x", "y", word) for word in words] + [
        ("xy", "", "aa"),
        ("", "xy", "a"),
    ]
    trigrams_df = create_trigram_df(spark, trigrams).drop("occurrences")
    expected = [
        ("x", "y", a, b) for a in words for b in words if edit_distance(a, b) == 1
    ]
    assert_same_rows(
        edit_neighbours.join_one_edit_apart(trigrams_df, trigrams_df), expected
    )
    short_words_df = trigrams_df.filter("length(w3) < 4")
    expected_short = [row for row in expected if len(row[2]) < 4]
    assert_same_rows(
        edit_neighbours.join_one_edit_apart(short_words_df, trigrams_df), expected_short
    )
