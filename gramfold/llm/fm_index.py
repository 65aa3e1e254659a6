"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from gramfold.llm.batches import sizes_to_offsets

SAMPLE_INTERVAL = 8


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree that answers symbol rank queries with one bit vector rank per level.

    Uses the wavelet matrix layout: all nodes of a level share one bit vector, left children first.
    This needs no pointers, so it scales to large alphabets such as a word vocabulary.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((shift, RankBitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, bits, left_size in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, left_size + ones, positions - ones
            )
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, left_size in self._levels:
            is_right = bits[positions]
            ones = bits.rank(positions)
            symbols = 2 * symbols + is_right
            positions = np.where(is_right, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique zero sentinel.

    The first pass sorts by as many symbols as fit in 63 bits. Each later pass doubles the prefix
    length and re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        reordered = suffixes[tied][order]
        suffixes[tied] = reordered
        is_boundary = np.ones(len(tied) + 1, np.bool_)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[reordered] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = ranks[reordered] * size + ranks[reordered + prefix_len]
        prefix_len *= 2
    return suffixes


class FmIndex:
    """A phrase search index over positive symbols. The original sequence is not stored."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._counts = np.bincount(text)
        self._smaller = sizes_to_offsets(self._counts)
        self._preceding = WaveletTree(text[suffixes - 1], len(self._counts))
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for each row of ``phrases``. Unknown symbols never match.

        Returns the indices of the matching phrases and their half-open suffix array ranges.
        """
        is_known = (phrases > 0) & (phrases < len(self._counts))
        is_known &= self._counts[phrases * is_known] > 0
        active = np.flatnonzero(is_known.all(axis=1))
        ranges = np.repeat([[0], [self._smaller[-1]]], len(active), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active]
            ranges = self._smaller[symbols] + self._preceding.rank(symbols, ranges)
            has_match = ranges[0] < ranges[1]
            active = active[has_match]
            ranges = ranges[:, has_match]
        return active, ranges[0], ranges[1]

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Convert suffix array indices to text positions by LF-mapping each back to a sample."""
        positions = np.empty(len(suffixes), np.int64)
        pending = np.arange(len(suffixes))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled[suffixes]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(suffixes[~is_sampled])
            pending = pending[~is_sampled]
            suffixes = self._smaller[symbols] + ranks
        return positions
