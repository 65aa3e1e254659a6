"""Vectorized word tokenization that avoids creating a Python object per word."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

from gramfold.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE_TABLE = bytes(range(256)).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash a batch of sequences, where the n-th column holds the n-th hash of every sequence."""
    columns = iter(columns)
    hashes = next(columns).astype(np.uint64)
    for column in columns:
        hashes *= _GOLDEN_RATIO
        hashes += column
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of ``size`` values starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    return hash_sequences(padded[shift : shift + len(hashes)] for shift in range(size))


class TokenizedChunk:
    """A chunk of texts split into words on ASCII separators, with A-Z lowercased.

    Word indices span the whole chunk. The words of text ``i`` range from ``bounds[i]`` to
    ``bounds[i + 1]``, and word ``n`` is ``vocabulary[ids[n]]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_offsets = concat_bytes(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word > continues_word[:-1])
        self.ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)

        offsets = pa.py_buffer(sizes_to_offsets(self.ends - self.starts))
        word_bytes = pa.py_buffer(self.data.translate(_LOWER_CASE_TABLE, separators))
        words = pa.LargeStringArray.from_buffers(len(self.starts), offsets, word_bytes)
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.ids
        ]

    def characters(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges to code point ranges relative to the containing text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.text_offsets[
            np.searchsorted(self.bounds, word_starts, "right") - 1
        ]
        byte_offsets = np.stack(
            [text_starts, self.starts[word_starts], self.ends[word_ends - 1]]
        )
        origin, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - origin, end - origin
