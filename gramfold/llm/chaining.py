"""Collinear chaining of seed matches between two texts, and alignment along the chains."""

import math
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_PENALTY = 0.1

# An alignment scores 1 per word minus EDIT_PENALTY per edit. Extension stops once the score falls
# more than X_DROP below the best so far.
EDIT_PENALTY = 4
X_DROP = 30

# Up to this many remaining words, checking for an early exit is faster than extending.
_SHORT_TAIL_LENGTH = 400

# Number of words compared at a time when extending an exact match.
_STRIDE = 16


class Match(NamedTuple):
    """Half-open word ranges in a text and its source, with edit distance at most ``edits``."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return self.end - self.start

    @property
    def diagonal(self) -> int:
        return self.source_start - self.start

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(self.length, self.source_end - self.source_start)


class _FenwickTree:
    """Fenwick tree with O(log n) point updates and prefix maximum queries."""

    _NOTHING = (-math.inf, None)

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int | None]:
        nodes, max_entry = self._nodes, self._NOTHING
        while prefix_length:
            if nodes[prefix_length] > max_entry:
                max_entry = nodes[prefix_length]
            prefix_length &= prefix_length - 1
        return max_entry


def chain_matches(
    matches: Sequence[Match], gap_penalty: float = GAP_PENALTY
) -> list[list[Match]]:
    """Group matches, sorted by start, into collinear chains, with the highest-scoring chain first.

    A gap's penalty decomposes into one term per endpoint. A sweep over the text can therefore index
    the finished matches in a Fenwick tree by source position, and find each match's best
    predecessor with a single prefix maximum query.
    """
    if len(matches) == 1:
        return [list(matches)]
    source_ends = sorted({match.source_end for match in matches})
    pending = deque(sorted(range(len(matches)), key=lambda index: matches[index].end))
    tree = _FenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[0]].end <= match.start:
            index = pending.popleft()
            _, end, _, source_end, _ = matches[index]
            adjusted_score = scores[index] + gap_penalty * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source_start))
        gain = adjusted_score - gap_penalty * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    chains, visited = [], {None}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Match],
    max_gap: int,
    min_identity: float,
) -> list[Match]:
    """Extend a chain's seed matches into gapped alignments of the underlying words.

    Adjacent alignments are merged across gaps of up to ``max_gap`` words if the merged alignment
    meets ``min_identity``.
    """
    alignments, last = [], Match(0, 0, 0, 0)
    for match in chain:
        start = match.start
        while (start := max(start, last.end)) < match.end:
            source_start = match.source_start + start - match.start
            right_len, source_right_len, edits = _extend_alignment(
                words, source, start, source_start
            )
            if right_len:
                preceding = (
                    words[last.end : start],
                    source[last.source_end : source_start],
                )
                left_len, source_left_len, left_edits = _extend_alignment(
                    preceding[0][::-1], preceding[1][::-1], 0, 0
                )
                last = Match(
                    start - left_len,
                    start + right_len,
                    source_start - source_left_len,
                    source_start + source_right_len,
                    edits + left_edits,
                )
                alignments.append(last)
                if len(alignments) > 1:
                    alignments[-2:] = _merge_alignments(
                        *alignments[-2:], max_gap, min_identity
                    )
            start += 1
    return alignments


def _merge_alignments(
    first: Match, second: Match, max_gap: int, min_identity: float
) -> list[Match]:
    gaps = second.start - first.end, second.source_start - first.source_end
    edits = first.edits + max(gaps) + second.edits
    merged = Match(
        first.start, second.end, first.source_start, second.source_end, edits
    )
    gaps_allowed = 0 <= min(gaps) and max(gaps) <= min(
        max_gap, first.length, second.length
    )
    return (
        [merged]
        if gaps_allowed and merged.identity >= min_identity
        else [first, second]
    )


def _extend_alignment(
    a: list[int], b: list[int], a_start: int, b_start: int
) -> tuple[int, int, int]:
    """Return ``(length in a, length in b, edits)`` of the best extension from two start positions.

    Uses greedy X-drop extension (Zhang, Schwartz, Wagner and Miller, 2000). For each edit count, it
    tracks the furthest-reaching point on every diagonal and extends it along matching words.
    """
    best_score = 0
    best = (0, 0, 0)
    a_size = len(a)
    b_size = len(b)
    frontier, edits = {b_start - a_start: a_start}, 0
    while frontier:
        candidates = []
        score_offset = (a_start + b_start) / 2 + EDIT_PENALTY * edits
        for diagonal, i in frontier.items():
            j = i + diagonal
            if i < a_size and j < b_size:
                if a[i] == b[j]:
                    i = _extend_exact_match(a, b, i, diagonal)
                    j = i + diagonal
            elif i > a_size or j > b_size:
                continue
            score = (i + j) / 2 - score_offset
            if score > best_score:
                best_score = score
                best = (i - a_start, j - b_start, edits)
            if not edits and _can_skip_extension(a, b, i, j):
                return best
            candidates.append((score, diagonal, i))
        frontier = {}
        edits = edits + 1
        min_score = best_score - X_DROP
        for score, diagonal, i in candidates:
            if score >= min_score:
                if i >= frontier.get(diagonal - 1, 0):
                    frontier[diagonal - 1] = i + 1
                if i >= frontier.get(diagonal, 0):
                    frontier[diagonal] = i + 1
                if i > frontier.get(diagonal + 1, -1):
                    frontier[diagonal + 1] = i
    return best


def _extend_exact_match(a: list[int], b: list[int], i: int, diagonal: int) -> int:
    """Return the end index in ``a`` of the exact match that starts at ``i`` on ``diagonal``."""
    limit = min(len(a), len(b) - diagonal)
    while (stop := i + _STRIDE) <= limit and a[i:stop] == b[
        i + diagonal : stop + diagonal
    ]:
        i = stop
    while i < limit and a[i] == b[i + diagonal]:
        i += 1
    return i


def _can_skip_extension(a: list[int], b: list[int], a_start: int, b_start: int) -> bool:
    """Check whether the remaining texts are short and share no n-gram that could offset an edit."""
    if min(len(a) - a_start, len(b) - b_start) < EDIT_PENALTY:
        return True
    if len(a) - a_start + len(b) - b_start > _SHORT_TAIL_LENGTH:
        return False
    a_ngrams = set(zip(*(a[a_start + shift :] for shift in range(EDIT_PENALTY))))
    return a_ngrams.isdisjoint(
        zip(*(b[b_start + shift :] for shift in range(EDIT_PENALTY)))
    )
