"""Utilities for merging half-open spans and removing them from text."""

from collections.abc import Sequence

import numpy as np


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, np.bool_)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def remove_spans(text: str, starts: Sequence[int], ends: Sequence[int]) -> str:
    """Return ``text`` with the given spans removed. Spans must be sorted and disjoint."""
    return "".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
