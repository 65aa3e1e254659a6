"""Shingling, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

A sketch is built from one-permutation MinHash samples: the minimum shingle hash in each of 1,024
bins. Each sample flips one of 2,048 parity bits. Shared samples cancel when two sketches are XORed,
so the result reflects only the differing samples and the estimate improves as similarity increases.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gramfold.llm.words import TokenizedChunk, hash_windows, hash_sequences, mix64

_BIN_BITS = 10
_PARITY_BITS = 2048

# Sketch layout in 64-bit words: parity bits, bin occupancy bitmap, sample count and shingle count.
_PARITY_SLICE = slice(0, _PARITY_BITS // 64)
_OCCUPANCY_SLICE = slice(
    _PARITY_SLICE.stop, _PARITY_SLICE.stop + (1 << _BIN_BITS) // 64
)
_SAMPLES = _OCCUPANCY_SLICE.stop
_SIZE = _OCCUPANCY_SLICE.stop + 1
SKETCH_WORDS = _SIZE + 1

# A pair is rejected only if its estimate is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5
_SHINGLE_BATCH_SIZE = 512


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate matching and LSH candidate generation.

    With the defaults, the probability that a pair shares no band is 2.3 in a million at the
    threshold and 5 in a billion at 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_samples: int = 5


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = TokenizedChunk(texts)
    hashes = words.hashes()
    window_hashes = hash_windows(hashes, shingle_words)
    sets = []
    for start, stop in itertools.pairwise(words.bounds.tolist()):
        if stop - start <= shingle_words:
            sets.append(hash_windows(hashes[start:stop], shingle_words)[:1])
        else:
            shingles = np.sort(window_hashes[start : stop - shingle_words + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Check whether two non-empty shingle sets have a Jaccard similarity of at least ``percent``."""
    n_shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * n_shared >= percent * (len(a) + len(b) - n_shared)


def band_keys(sets: list[np.ndarray], bands: int, band_samples: int) -> np.ndarray:
    """Compute an LSH key per set and band. Keys match if all MinHash samples in the band match."""
    n_hashes = bands * band_samples
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.full((len(sets), n_hashes), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(signatures, sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return hash_sequences(
        np.split(mix64(signatures.astype(np.uint64)), band_samples, axis=1)
    )


def odd_sketch(shingles: np.ndarray) -> bytes:
    """Build the odd sketch of a sorted shingle set, serialized as ``SKETCH_WORDS`` 64-bit words."""
    bins = (shingles >> np.uint64(64 - _BIN_BITS)).astype(np.intp)
    samples = shingles[np.diff(bins, prepend=-1) > 0]
    flips = np.bincount(
        (samples % _PARITY_BITS).astype(np.intp), minlength=_PARITY_BITS
    )
    occupancy = np.bincount(bins, minlength=1 << _BIN_BITS) > 0
    counts = np.array([len(samples), len(shingles)], np.uint64)
    return (
        np.packbits(np.append(flips & 1 == 1, occupancy)).tobytes() + counts.tobytes()
    )


def compare_sketches(
    a: np.ndarray, b: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's estimated similarity and whether it could reach ``percent``.

    The bins occupied by either set sample the union without replacement, so sampling error is small
    for short texts. The margin accounts for both sampling error and parity bit collisions.
    """
    threshold = percent / 100
    hamming_distance = np.bitwise_count(a[:, _PARITY_SLICE] ^ b[:, _PARITY_SLICE]).sum(
        axis=1
    )
    n_sampled = np.bitwise_count(a[:, _OCCUPANCY_SLICE] | b[:, _OCCUPANCY_SLICE]).sum(
        axis=1
    )
    load = (
        -np.log(np.maximum(1 - 2 * hamming_distance / _PARITY_BITS, 1 / _PARITY_BITS))
        / 2
    )
    n_shared = (a[:, _SAMPLES] + b[:, _SAMPLES] - load * _PARITY_BITS) / 2

    n_union = (a[:, _SIZE] + b[:, _SIZE]) / (1 + threshold)
    n_unsampled = np.maximum(n_union - n_sampled, 0)
    sampling_margin = _MARGIN_STDDEVS * np.sqrt(
        threshold * (1 - threshold) * n_sampled * n_unsampled / n_union
    )
    sampling_margin = np.minimum(sampling_margin, (1 - threshold) * n_unsampled)
    load_at_threshold = 2 * (1 - threshold) * n_sampled / _PARITY_BITS
    collision_variance = _PARITY_BITS * (
        np.expm1(4 * load_at_threshold) / 4 - load_at_threshold
    )
    margin = np.hypot(
        sampling_margin, _MARGIN_STDDEVS * np.sqrt(collision_variance) / 2
    )

    passes_size_filter = 100 * np.minimum(
        a[:, _SIZE], b[:, _SIZE]
    ) >= percent * np.maximum(a[:, _SIZE], b[:, _SIZE])
    return n_shared / n_sampled, passes_size_filter & (
        n_shared + margin >= threshold * n_sampled
    )
