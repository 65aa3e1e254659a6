import math
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gramfold.llm import queries
from gramfold.llm.lattice import Lattice, piece_weights
from gramfold.llm.likelihood import score_documents
from gramfold.llm.piece_models import serialize_bpe_model, resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, table, tokenize_words


@cache
def given_weights():
    path = resolve_tokenizer_path(queries.PIECE_VOCABULARY).removeprefix("file://")
    return piece_weights(Path(path).read_bytes())


def segmentation_log_probs(data, pieces):
    """Return the log probability of every segmentation of the bytes into pieces."""
    if not data:
        return [0.0]
    candidates = [(piece, weight) for piece, weight in pieces if piece in data]
    return [
        weight + suffix_log_prob
        for piece, weight in candidates
        if data.startswith(piece)
        for suffix_log_prob in segmentation_log_probs(data[len(piece) :], candidates)
    ]


def test_lattice_matches_hand_computed_marginals():
    lattice = Lattice(
        [(b"a", math.log(0.5)), (b"b", math.log(0.3)), (b"ab", math.log(0.2))]
    )
    actual = np.exp(
        lattice.log_marginals(pa.array(["a", "b", "ab", "abab", "", "abc"]))
    )
    assert actual == pytest.approx([0.5, 0.3, 0.35, 0.35**2, 1, 0])


def test_forward_algorithm_sums_all_segmentations():
    pieces, _ = given_weights()
    words = [" the", " ergeßt", " \U00010400a", " 中文", " don't"]
    expected = [
        np.logaddexp.reduce(segmentation_log_probs(word.encode(), pieces))
        for word in words
    ]
    assert Lattice(pieces).log_marginals(pa.array(words)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "scores, odds",
    [((-0.5, -1.5, -2.5), [1, math.e, math.e**2]), ((0.0, -1.0, -70.0), [1, 2, 3])],
)
def test_log_probabilities_are_preserved_and_ranks_follow_zipf(scores, odds):
    pieces, eos_log_prob = piece_weights(
        serialize_bpe_model(zip("abc", scores), "<unk>")
    )
    weights = np.exp([weight for _, weight in pieces])
    assert weights[0] / weights[:3] == pytest.approx(odds)
    assert weights.sum() + math.exp(eos_log_prob) == pytest.approx(1)


def forward_backward(data, weights):
    """Return the lattice arcs (start, end, piece) and per-offset forward and backward log sums."""
    spans = (
        (i, j)
        for i in range(len(data))
        for j in range(i + 1, min(i + 64, len(data)) + 1)
    )
    arcs = [(i, j, data[i:j]) for i, j in spans if data[i:j] in weights]
    alpha = [0.0] + [-math.inf] * len(data)
    beta = [-math.inf] * len(data) + [0.0]
    for i, j, piece in arcs:
        alpha[j] = np.logaddexp(alpha[j], alpha[i] + weights[piece])
    for i, j, piece in reversed(arcs):
        beta[i] = np.logaddexp(beta[i], beta[j] + weights[piece])
    return arcs, alpha, beta


def fit_em_weights(words):
    """Fit piece weights with four unvectorized EM iterations over the distinct words."""
    prior = Counter()
    for piece, weight in given_weights()[0]:
        prior[piece] += math.exp(weight)
    total = prior.total()
    weights = {piece: math.log(p) for piece, p in prior.items()}
    for _ in range(4):
        expected_counts = Counter(
            {piece: 1000 * p / total for piece, p in prior.items()}
        )
        for word in words:
            arcs, alpha, beta = forward_backward(f" {word}".encode(), weights)
            for i, j, piece in arcs:
                expected_counts[piece] += math.exp(
                    alpha[i] + weights[piece] + beta[j] - alpha[-1]
                )
        scale = total / expected_counts.total()
        weights = {piece: math.log(n * scale) for piece, n in expected_counts.items()}
    return weights


def brute_force(docs, is_training):
    tokenized = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in docs]
    counts = Counter(
        token for n, tokens in tokenized if is_training(n) for token in tokens
    )
    pieces = fit_em_weights(counts.keys() - {None}).items()
    eos_log_prob = given_weights()[1]
    vocab = sorted({word for _, text in docs for word in tokenize_words(text)})
    marginals = Lattice(pieces).log_marginals(pa.array([f" {word}" for word in vocab]))
    n_train = counts.total()
    log_backoff = math.log(0.75 * len(counts) + 1)
    weight = {
        token: logp + log_backoff
        for token, logp in [(None, eos_log_prob), *zip(vocab, marginals)]
    }
    weight |= {
        token: np.logaddexp(weight[token], math.log(n - 0.75))
        for token, n in counts.items()
    }
    normalizer = n_train + 0.5 * (len(counts) + 1)
    for doc_id, tokens in tokenized:
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / normalizer) for token in tokens
        )
        score = math.fsum(
            weight[token] - math.log(n_train + 1) for token in tokens
        ) / math.log(10)
        n_known = sum(token in counts for token in tokens)
        yield doc_id, len(tokens), n_known, n_train, base_score, score


def test_scores_match_brute_force(spark, small_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    docs = helpers.read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (n, not is_training(n), *rest) for n, *rest in brute_force(docs, is_training)
    ]
    assert_same_rows(queries.lattice_likelihood(spark, small_dir), expected)


@pytest.mark.parametrize(
    "common_words, least_id", [(0, 5), (40, 5), (10**6, 2**63 - 1)]
)
def test_handles_edge_cases_at_any_broadcast_size(
    spark, as_if_large, common_words, least_id
):
    docs = helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    path = resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    scored = score_documents(docs, path, col("doc_id") > least_id, common_words)
    assert_same_rows(
        scored, brute_force(EDGE_CASE_TEXTS, lambda n: n is not None and n > least_id)
    )


def test_word_and_subword_models_are_fit_on_training_rows_only(spark):
    words = helpers.make_random_words(1, 200)
    docs = [
        (1, " ".join(words * 20)),
        (2, " ".join(words)),
        (3, helpers.make_random_text(2, 200)),
    ]
    path = resolve_tokenizer_path(queries.PIECE_VOCABULARY)

    def collect_scores(rows):
        return sorted(
            score_documents(table(spark, rows), path, col("doc_id") == 1).collect()
        )

    _, in_vocab, out_of_vocab = collect_scores(docs)
    assert in_vocab.score > 1.02 * in_vocab.base_score
    # In log10 units, six random digits cost 6 and the out-of-vocabulary penalty is about 1.5.
    assert out_of_vocab.score / out_of_vocab.n_tokens > -11
    assert collect_scores([*docs, (4, docs[2][1])])[2].score == pytest.approx(
        out_of_vocab.score
    )
