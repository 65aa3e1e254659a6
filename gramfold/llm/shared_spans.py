"""Find spans bounded by two nearby blocks of shared words that also occur in an earlier document.

Larger corpora have more runs shared by chance, and the span count grows quadratically with that
density, so only the blocks are persisted. Spans are generated and shuffled as packed arrays over
multiple passes, keeping only the few that have a potential source.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gramfold.llm.batches import expand_ranges, map_chunks, split_by_size
from gramfold.llm.shared_runs import (
    PACKED_SCHEMA,
    change_mask,
    pack_buckets,
    flat_map_groups,
    unpack_buckets,
)
from gramfold.llm.tables import store
from gramfold.llm.words import hash_sequences

BLOCKS = "packed binary, size int, n_spans bigint"

# A packed span takes about 16 bytes, so each pass uses about half as much disk as the plain text.
_TEXT_BYTES_PER_SPAN = 32
_LEAST_SHARE = 1 << 24
_SPANS_PER_BUCKET = 1 << 18

# A pair's sources are replicated to all its slices. The cap keeps replication linear in the input.
_DOUBTS_PER_SLICE = 128
_MAX_SLICES = 16

_SPANS = (
    "pair bigint, doc_id bigint, start int, head_end int, tail_start int, end int, "
    "in_doubt int, slices bigint"
)


def pack_blocks(blocks: list[tuple], apart: int) -> list[dict]:
    """Pack blocks into a single row with the ``BLOCKS`` schema.

    A span connects blocks in the same segment with a gap of at most ``apart`` words. Blocks must be
    sorted tuples of ``(segment_id, doc_id, start, end, key, has_source, next_uncut)``, where
    ``next_uncut`` is the distance from the start to the next word not marked for removal.
    """
    if not blocks:
        return []
    segment_ids, doc_ids, starts, ends, *other_columns = np.array(blocks, np.int64).T
    start_keys = (segment_ids << 32) + starts
    end_keys = (segment_ids << 32) + ends
    indices = np.arange(len(starts))
    first_tails = np.searchsorted(np.maximum.accumulate(end_keys), start_keys, "right")
    span_counts = np.searchsorted(start_keys, end_keys + apart, "right") - first_tails
    (row,) = pack_buckets(
        np.zeros_like(indices),
        doc_ids,
        starts,
        ends - starts,
        *other_columns,
        indices - first_tails,
        span_counts
    )
    return [{**row, "n_spans": span_counts.sum()}]


def find_shared_spans(
    blocks_df: DataFrame, text_bytes: int, shortest: float, min_words: int, reach: int
) -> DataFrame:
    """Return candidate duplicate spans (``in_doubt``) and their sources from persisted blocks.

    Spans bounded by the same two blocks share a ``pair`` key. A source has at least ``shortest``
    words. A candidate has at least ``min_words`` words, not all of them marked for removal, and a
    gap of at most ``reach`` words between its blocks.
    """
    num_spans = blocks_df.selectExpr("sum(n_spans)").first()[0] or 1
    num_passes = math.ceil(
        num_spans / max(text_bytes // _TEXT_BYTES_PER_SPAN, _LEAST_SHARE)
    )
    num_buckets = max(num_spans // (num_passes * _SPANS_PER_BUCKET), 64)

    def generate_spans(
        pass_index: int, packed: pa.Array, sizes: pa.Array
    ) -> list[dict]:
        block_row = {"packed": packed[0].as_py(), "size": sizes[0].as_py()}
        span_rows = []
        (
            doc_ids,
            starts,
            lengths,
            keys,
            has_source,
            next_uncut,
            lookback,
            span_counts,
        ) = unpack_buckets([block_row], 8)
        ends = starts + lengths
        selected = np.flatnonzero((keys >> 16) % num_passes == pass_index)
        for batch in (
            selected[part]
            for part in split_by_size(span_counts[selected], _SPANS_PER_BUCKET)
        ):
            range_indices, tails = expand_ranges(
                batch - lookback[batch], batch - lookback[batch] + span_counts[batch]
            )
            heads = batch[range_indices]
            meets_min_length = ends[tails] - starts[heads] >= shortest
            heads = heads[meets_min_length]
            tails = tails[meets_min_length]
            span_lengths = ends[tails] - starts[heads]
            gaps = starts[tails] - ends[heads]
            is_candidate = (
                (span_lengths >= min_words)
                & (gaps <= reach)
                & (next_uncut[heads] < span_lengths)
            )
            is_candidate = is_candidate & has_source[heads] & has_source[tails]
            pair_keys = hash_sequences(
                keys[np.stack([heads, tails])].view(np.uint64)
            ).view(np.int64)
            span_columns = starts[heads], lengths[heads], lengths[tails], span_lengths
            span_rows += pack_buckets(
                pair_keys % num_buckets,
                pair_keys,
                doc_ids[heads],
                *span_columns,
                is_candidate
            )
        return span_rows

    def run_pass(pass_index: int) -> DataFrame:
        spans_df = map_chunks(
            blocks_df.drop("n_spans"),
            functools.partial(generate_spans, pass_index),
            PACKED_SCHEMA,
            limit=0,
        )
        return store(
            flat_map_groups(spans_df, ["bucket"], _filter_candidate_spans, _SPANS),
            "spans",
        )

    return functools.reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _filter_candidate_spans(rows: list[dict]) -> Iterator[dict]:
    """Keep each pair's candidates after its first document and spans before its last candidate."""
    spans = unpack_buckets(rows, 7)
    spans = spans[:, pd.Index(spans[0]).isin(spans[0, spans[-1] > 0])]
    (
        pair_keys,
        doc_ids,
        starts,
        head_lengths,
        tail_lengths,
        span_lengths,
        is_candidate,
    ) = spans[:, np.argsort(spans[0])]
    group_starts = np.flatnonzero(change_mask(pair_keys))
    group_ids = np.cumsum(change_mask(pair_keys)) - 1
    first_doc_ids = np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    is_candidate &= doc_ids > first_doc_ids
    last_candidate_doc_ids = np.maximum.reduceat(
        np.where(is_candidate, doc_ids, first_doc_ids), group_starts
    )[group_ids]
    slice_counts = -(-np.add.reduceat(is_candidate, group_starts) // _DOUBTS_PER_SLICE)
    columns = {
        "pair": pair_keys,
        "doc_id": doc_ids,
        "start": starts,
        "head_end": starts + head_lengths,
        "tail_start": starts + span_lengths - tail_lengths,
        "end": starts + span_lengths,
        "in_doubt": is_candidate,
        "slices": np.minimum(slice_counts, _MAX_SLICES)[group_ids],
    }
    for batch in (
        pa.table(columns)
        .filter((is_candidate > 0) | (doc_ids < last_candidate_doc_ids))
        .to_batches(4096)
    ):
        yield from batch.to_pylist()
