"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards, indexes the words of one shard at a time and searches
the index for all benchmark phrases. The documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from gramfold.llm.batches import (
    CHUNK_BYTES,
    broadcast,
    chunked_udf,
    expand_ranges,
    sizes_to_offsets,
)
from gramfold.llm.fm_index import FmIndex
from gramfold.llm.spans import remove_spans, merge_spans
from gramfold.llm.tables import store, unique_column_name, with_struct_fields
from gramfold.llm.words import NOT_ALPHANUMERIC, TokenizedChunk

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

# FM-index symbols: a separator that prevents matches across documents, followed by the word ids.
_BORDER, _FIRST_WORD = 1, 2

_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, clean_text string, "
    "spans array<struct<start: int, end: int, first_word: int, n_words: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find overlaps between each row's ``text`` and the ``benchmark`` items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
    is any ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds:

    - ``n_words``: the word count;
    - ``n_hit``: the number of words covered by a phrase match;
    - ``contaminated``: whether any phrase matched;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``spans``: the merged matches, in code points and words;
    - ``clean_text``: the text with those spans removed.

    The benchmark is broadcast in blocks of about ``block_bytes``, one pass over the rows per block.

    Null and empty texts in either input have no words and are left unchanged. A text longer than
    ``shard_bytes`` gets its own shard. Items with a null id still match but are not listed, and
    ids are deduplicated. Every row gets a result, including duplicates. Empty ``docs`` returns an
    empty result, and an empty benchmark yields no matches. Existing columns with the same names are
    overwritten.
    """
    searched, col_name = _search_benchmark(
        docs, benchmark, window_words, shard_bytes, block_bytes
    )
    result = col(col_name)
    findings = result.withField("clean_text", coalesce(result.clean_text, "text"))
    return with_struct_fields(
        searched, findings.withField("contaminated", result.n_hit > 0)
    ).drop(col_name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving all columns unchanged."""
    searched, col_name = _search_benchmark(
        docs, benchmark, WINDOW_WORDS, CHUNK_BYTES, BENCHMARK_BLOCK_BYTES
    )
    return searched.filter(col(col_name).n_hit == 0).drop(col_name)


class _BenchmarkPhrases:
    """The distinct phrases in a benchmark block, each mapped to the items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedChunk(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        self._by_length = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            item_idx, starts = expand_ranges(
                words.bounds[rows], words.bounds[rows + 1] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(words.ids, length)[
                starts
            ]
            phrases, phrase_idx = np.unique(windows, axis=0, return_inverse=True)
            phrase_idx, item_idx = np.divmod(
                np.unique(phrase_idx * len(items) + rows[item_idx]), len(items)
            )
            self._by_length.append(
                (phrases, sizes_to_offsets(np.bincount(phrase_idx)), item_idx)
            )

    def find(self, shard: TokenizedChunk) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return all matches as ``(text index, first word, word count)``, and item ids per text."""
        rows = shard.rows()
        symbols = np.full(len(rows) + len(shard.counts), _BORDER, np.int32)
        symbols[np.arange(len(rows)) + rows] = shard.ids + _FIRST_WORD
        index = FmIndex(symbols)
        text_starts = _text_starts(shard)
        shard_word_ids = pc.index_in(self._vocabulary, shard.vocabulary).fill_null(
            -_FIRST_WORD
        )
        word_to_symbol = shard_word_ids.to_numpy() + _FIRST_WORD

        hits = [np.empty((0, 3), np.int64)]
        item_ids = defaultdict(set)
        for phrases, item_offsets, items in self._by_length:
            matched_phrases, starts, stops = index.search(word_to_symbol[phrases])
            range_ids, suffixes = expand_ranges(starts, stops)
            positions = index.locate(suffixes)
            hit_rows = np.searchsorted(text_starts, positions, "right") - 1
            lengths = np.full(len(hit_rows), phrases.shape[1])
            hits.append(
                np.column_stack([hit_rows, positions - text_starts[hit_rows], lengths])
            )
            for row, phrase_idx in set(
                zip(hit_rows.tolist(), matched_phrases[range_ids].tolist())
            ):
                matched_items = items[
                    item_offsets[phrase_idx] : item_offsets[phrase_idx + 1]
                ]
                item_ids[row].update(
                    self._item_ids[item_idx] for item_idx in matched_items
                )
        return np.concatenate(hits), item_ids


def _text_starts(shard: TokenizedChunk) -> np.ndarray:
    """Return each text's start offset in the index, allowing for a separator after every text."""
    return shard.bounds + np.arange(len(shard.bounds))


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a findings struct column to ``docs`` and return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    col_name = unique_column_name(docs, "_findings")
    docs = docs.withColumn(col_name, lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>"))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            docs = store(docs, "searched")
        phrases = broadcast(docs.sparkSession, _BenchmarkPhrases(items, window_words))
        docs = docs.withColumn(col_name, _findings(phrases, col(col_name), shard_bytes))
    return docs, col_name


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = (
        benchmark.selectExpr("CAST(item_id AS STRING)", "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws('', item_id, text)))"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()


def _findings(phrases: Broadcast, prev_findings: Column, shard_bytes: int) -> Column:
    def search(texts: pa.Array, previous: pa.Array) -> list[dict]:
        return _search_shard(phrases.value, texts, previous.to_pylist())

    return chunked_udf(search, _FINDINGS_SCHEMA, shard_bytes)("text", prev_findings)


def _search_shard(
    phrases: _BenchmarkPhrases, texts: pa.Array, prev_findings: list[dict | None]
) -> list[dict]:
    """Return each text's findings, merged with those from previous benchmark blocks."""
    shard = TokenizedChunk(texts, NOT_ALPHANUMERIC)
    hits, item_ids = phrases.find(shard)
    prev_hits = []
    for text_idx, prev in enumerate(prev_findings):
        if prev:
            item_ids[text_idx].update(prev["item_ids"])
            prev_hits += [
                (text_idx, span["first_word"], span["n_words"])
                for span in prev["spans"]
            ]
    rows, offsets, lengths = np.vstack([hits, *prev_hits]).T

    text_starts = _text_starts(shard)
    starts, stops = merge_spans(
        text_starts[rows] + offsets, text_starts[rows] + offsets + lengths
    )
    rows = np.searchsorted(text_starts, starts, "right") - 1
    char_starts, char_ends = shard.characters(starts - rows, stops - rows)
    spans = np.column_stack(
        [char_starts, char_ends, starts - text_starts[rows], stops - starts]
    )

    defaults = {"n_hit": 0, "item_ids": [], "spans": []}
    findings = [{"n_words": count, **defaults} for count in shard.counts.tolist()]
    hit_rows, group_starts = np.unique(rows, return_index=True)
    for row, row_spans in zip(hit_rows.tolist(), np.split(spans, group_starts[1:])):
        findings[row].update(
            n_hit=row_spans[:, 3].sum(),
            item_ids=sorted(item_ids[row] - {None}),
            spans=list(map(tuple, row_spans.tolist())),
            clean_text=remove_spans(
                texts[row].as_py(), row_spans[:, 0], row_spans[:, 1]
            ),
        )
    return findings
