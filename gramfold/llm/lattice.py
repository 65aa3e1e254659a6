"""String probabilities under a unigram subword model, marginalized over all segmentations."""

import copy
import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from gramfold.llm.words import concat_bytes

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def piece_weights(model: bytes) -> tuple[list[tuple[bytes, float]], float]:
    """Return natural log probabilities for a SentencePiece model's pieces and the end token.

    Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted
    using Zipf's law: the piece at rank n gets weight 1/n. The end token and the byte fallback pieces
    get the weight of the rarest piece, and all weights are normalized to sum to one.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
        tokenizer.is_byte,
    )
    ids = [
        i
        for i in range(tokenizer.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    pieces = [
        piece.replace(_WORD_START, " ").encode() for piece in tokenizer.id_to_piece(ids)
    ]
    scores = np.array(tokenizer.get_score(ids))
    if (scores == scores.round()).all():
        scores = -np.log(np.searchsorted(np.sort(-scores), -scores, "right"))
    pieces += [bytes([byte]) for byte in range(256)]
    scores = np.append(scores, np.full(256 + 1, scores.min()))
    *weights, end_weight = (scores - np.logaddexp.reduce(scores)).tolist()
    return list(zip(pieces, weights)), end_weight


class Lattice:
    """A trie of weighted pieces, matched at every byte offset of a batch of strings."""

    def __init__(self, pieces: Iterable[tuple[bytes, float]]):
        children, terminals = {}, []
        for piece, weight in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminals.append((node, weight))
        self._children = pd.Index(list(children))
        self._weights = np.full(len(children) + 1, -np.inf)
        np.logaddexp.at(self._weights, *map(np.array, zip(*terminals)))

    def log_marginals(self, strings: pa.Array) -> np.ndarray:
        """Return the natural log of each string's marginal probability."""
        paths = self._paths(strings)
        return paths.forward()[paths.lasts]

    def expected_uses(self, strings: pa.Array) -> dict[str, np.ndarray]:
        """Compute the expected count of each piece, by trie node, using forward-backward."""
        paths = self._paths(strings)
        forward = paths.forward()
        backward = paths.backward(-forward[paths.lasts])
        posteriors = np.exp(
            forward[paths.sources] + paths.weights + backward[paths.targets]
        )
        counts = np.bincount(paths.nodes, posteriors)
        return {"node": np.flatnonzero(counts), "uses": counts[counts > 0]}

    def reweighted(
        self, nodes: np.ndarray, counts: np.ndarray, prior_count: float
    ) -> "Lattice":
        """Return a copy fitted to ``counts``. Current weights add ``prior_count`` pseudocounts."""
        log_total = np.logaddexp.reduce(self._weights)
        weights = self._weights - log_total + np.log(prior_count)
        weights[nodes] = np.logaddexp(weights[nodes], np.log(counts))
        fitted = copy.copy(self)
        fitted._weights = weights - np.logaddexp.reduce(weights) + log_total
        return fitted

    def _paths(self, strings: pa.Array) -> "_Paths":
        data, offsets = concat_bytes(strings)
        string_ids = np.repeat(np.arange(len(strings)), np.diff(offsets))
        starts, ends, nodes = self._arcs(
            np.frombuffer(data, np.uint8), offsets[1:][string_ids]
        )

        # A string of n bytes has n + 1 states, so each string shifts later state indices by one.
        string_ids = string_ids[starts]
        shifts = np.arange(len(strings))
        depths = ends - offsets[string_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        return _Paths(
            firsts=offsets[:-1] + shifts,
            lasts=offsets[1:] + shifts,
            sources=(starts + string_ids)[order],
            targets=(ends + string_ids)[order],
            nodes=nodes[order],
            weights=self._weights[nodes[order]],
            steps=list(
                itertools.starmap(
                    slice, itertools.pairwise(np.bincount(depths).cumsum())
                )
            ),
        )

    def _arcs(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and trie node of every piece match that ends within its limit."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        arcs = []
        for length in itertools.count(1):
            nodes = (
                self._children.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            )
            matched = np.flatnonzero(np.isfinite(self._weights[nodes]))
            arcs.append((starts[matched], starts[matched] + length, nodes[matched]))
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]
            if not len(active):
                return tuple(map(np.concatenate, zip(*arcs)))


class _Paths(NamedTuple):
    """Initial states, final states and arcs for a batch of strings, with arcs grouped by end offset."""

    firsts: np.ndarray
    lasts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    steps: list[slice]

    def forward(self) -> np.ndarray:
        """Return the log of the total weight of all paths into each state."""
        return self._sweep(self.firsts, 0, self.sources, self.targets, self.steps)

    def backward(self, final_weights: np.ndarray) -> np.ndarray:
        """Return the log weight of all paths from each state, plus its string's final weight."""
        return self._sweep(
            self.lasts, final_weights, self.targets, self.sources, self.steps[::-1]
        )

    def _sweep(
        self, initial_states, initial_weights, sources, targets, steps
    ) -> np.ndarray:
        log_sums = np.full(self.lasts.max(initial=0) + 1, -np.inf)
        log_sums[initial_states] = initial_weights
        for arcs in steps:
            np.logaddexp.at(
                log_sums, targets[arcs], log_sums[sources[arcs]] + self.weights[arcs]
            )
        return log_sums
