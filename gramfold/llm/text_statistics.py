"""Text quality statistics for distinguishing prose from noise in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from gramfold.llm.words import TokenizedChunk, hash_windows, mix64

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"<>[]{}|\\/",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
    "top_trigram",
    "repeated_lines",
    "byte_entropy",
    "not_prose",
    *_BYTE_CLASSES,
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per name in ``STATISTICS``.

    Null and empty texts yield zeros. Byte-class features are fractions of the text's bytes, and
    repetition features are fractions of its words or lines.
    """
    words = TokenizedChunk(texts)
    lines = TokenizedChunk(texts, separators=b"\n\r")
    rows = words.rows()
    lengths = words.ends - words.starts
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(lines.counts, 1)
    trigrams = hash_windows(mix64(words.ids.astype(np.uint64)), 3) >> np.uint64(24)
    in_bounds = np.arange(len(rows)) + 3 <= words.bounds[1:][rows]
    repeated_words, top_word = _count_repeats(rows, words.ids, len(texts))
    repeated_trigrams, top_trigram = _count_repeats(
        rows[in_bounds], trigrams[in_bounds], len(texts)
    )
    ratios = _byte_class_ratios(words)
    stats = {
        name: ratios[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    stats |= {
        "words": words.counts,
        "word_length": np.bincount(rows, lengths, len(texts)) / word_count,
        "words_per_line": words.counts / line_count,
        "short_words": np.bincount(rows, lengths <= 3, len(texts)) / word_count,
        "repeated_words": repeated_words / word_count,
        "top_word": top_word / word_count,
        "repeated_trigrams": repeated_trigrams / word_count,
        "top_trigram": top_trigram / word_count,
        "repeated_lines": _count_repeats(lines.rows(), lines.ids, len(texts))[0]
        / line_count,
        "byte_entropy": -(ratios * np.log2(np.where(ratios > 0, ratios, 1))).sum(
            axis=1
        ),
        "not_prose": stats["exclamations"] + stats["symbols"] + stats["markup"],
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _byte_class_ratios(words: TokenizedChunk) -> np.ndarray:
    texts = np.split(np.frombuffer(words.data, np.uint8), words.text_offsets[1:-1])
    counts = np.stack([np.bincount(text, minlength=256) for text in texts])
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_repeats(
    rows: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of 40-bit values per text, both in total and for the most frequent value."""
    keys, counts = np.unique(rows << 40 | values.astype(np.int64), return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return np.bincount(keys >> 40, counts - 1, n_texts), max_repeats
