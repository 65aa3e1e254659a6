"""Find runs of words shared across documents and link each to its first occurrence.

A seed (a hashed word n-gram) starts at every word, so seeds are shuffled as packed arrays, with one
row per chunk and bucket.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gramfold.llm.batches import map_chunks
from gramfold.llm.tables import store
from gramfold.llm.words import TokenizedChunk, hash_windows

_TEXT_BYTES_PER_BUCKET = 4 << 20
_ROWS_PER_BATCH = 512

# Number of shuffle passes. Each handles a subset of the seeds, so only one is on disk at a time.
_SHARES = 3

PACKED_SCHEMA = "bucket bigint, size int, packed binary"
_RUNS_SCHEMA = "runs binary, doc_id bigint"


def find_shared_runs(
    texts_df: DataFrame, seed_words: int, text_bytes: int
) -> DataFrame:
    """Return the ``runs`` each ``doc_id`` in ``(text, doc_id)`` shares with another document.

    The first occurrence of a run links to itself. Use ``decode_runs`` to decode the runs.
    """
    num_buckets = max(text_bytes // _TEXT_BYTES_PER_BUCKET, 64)

    def build_links(pass_index: int) -> DataFrame:
        seeds_df = map_chunks(
            texts_df,
            lambda *cols: _seeds(*cols, seed_words, pass_index, num_buckets),
            PACKED_SCHEMA,
        )
        pass_links_df = flat_map_groups(
            seeds_df,
            ["bucket"],
            lambda rows: _link_seed_occurrences(rows, num_buckets),
            PACKED_SCHEMA,
        )
        return store(pass_links_df, "links")

    links_df = functools.reduce(DataFrame.union, map(build_links, range(_SHARES)))
    return flat_map_groups(
        links_df, ["bucket"], lambda rows: _runs(rows, seed_words), _RUNS_SCHEMA
    )


def decode_runs(runs: bytes) -> list[list[int]]:
    """Decode a document's runs into ordered ``[start, end, source_doc_id, source_start]`` lists.

    The source is the first document that contains the run.
    """
    return np.frombuffer(runs, np.int64).reshape(-1, 4).tolist()


def flat_map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[list[dict]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Group rows by ``keys``, stream each group through ``func`` and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        groups = itertools.groupby(sorted_rows, itemgetter(*keys))
        output_rows = (row for _, group in groups for row in func(list(group)))
        for batch_rows in itertools.batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_schema)
    )


def pack_buckets(bucket_ids: np.ndarray, *columns: np.ndarray) -> list[dict]:
    """Pack integer columns into one row per bucket, byte-shuffled so zero bytes compress well."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids, values = bucket_ids[order], np.stack(
        [column[order] for column in columns]
    )
    byte_planes = (
        values.view(np.uint8).reshape(len(columns), len(order), 8).transpose(0, 2, 1)
    )
    codec = pa.Codec("zstd")
    bounds = [*np.flatnonzero(change_mask(bucket_ids)), len(order)]
    return [
        {
            "bucket": bucket_ids[start],
            "size": stop - start,
            "packed": codec.compress(
                byte_planes[:, :, start:stop].copy().tobytes(), asbytes=True
            ),
        }
        for start, stop in itertools.pairwise(bounds)
    ]


def unpack_buckets(rows: list[dict], num_columns: int) -> np.ndarray:
    codec = pa.Codec("zstd")
    buffers = (
        codec.decompress(row["packed"], 8 * num_columns * row["size"]) for row in rows
    )
    byte_planes = np.concatenate(
        [np.frombuffer(buf, np.uint8).reshape(num_columns, 8, -1) for buf in buffers], 2
    )
    return byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), np.bool_)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _seeds(
    texts: pa.Array,
    doc_ids: pa.Array,
    seed_words: int,
    pass_index: int,
    num_buckets: int,
) -> list[dict]:
    """Return a chunk's packed seeds for one shuffle pass.

    A seed that repeats within a document is emitted again with its repeat number added to the hash.
    This lets it match the same repeat in a copy of the document, not just the first occurrence.
    """
    words = TokenizedChunk(texts)
    row_indices = words.rows()
    ngram_hashes = hash_windows(words.hashes(), seed_words).view(np.int64)
    remaining_words = words.bounds[1:][row_indices] - np.arange(len(row_indices))
    positions = np.flatnonzero(
        (remaining_words >= seed_words) & ((ngram_hashes >> 48) % _SHARES == pass_index)
    )
    seeds = ngram_hashes[positions]
    doc_seed_keys = pd.Series(seeds + row_indices[positions])
    duplicates = doc_seed_keys[doc_seed_keys.duplicated()]
    repeat_numbers = (
        duplicates.groupby(duplicates, sort=False).cumcount().to_numpy() + 1
    )
    seeds = np.append(seeds, seeds[duplicates.index] + repeat_numbers)
    positions = np.append(positions, positions[duplicates.index])
    row_indices = row_indices[positions]
    return pack_buckets(
        seeds % num_buckets,
        seeds,
        doc_ids.to_numpy()[row_indices],
        positions - words.bounds[row_indices],
    )


def _link_seed_occurrences(rows: list[dict], num_buckets: int) -> list[dict]:
    """For seeds that appear in multiple documents, link each occurrence to the first."""
    occurrences = unpack_buckets(rows, 3)
    occurrences = occurrences[:, pd.Index(occurrences[0]).duplicated(keep=False)]
    seeds, doc_ids, positions = occurrences[:, np.argsort(occurrences[0])]
    is_group_start = change_mask(seeds)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    source_ids = np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    source_positions = np.where(
        doc_ids == source_ids, positions, np.iinfo(np.int64).max
    )
    offsets = np.minimum.reduceat(source_positions, group_starts)[group_ids] - positions
    is_shared = source_ids < np.maximum.reduceat(doc_ids, group_starts)[group_ids]
    links = [column[is_shared] for column in (doc_ids, source_ids, offsets, positions)]
    return pack_buckets(
        hash_windows(links[0].view(np.uint64), 1).view(np.int64) % num_buckets, *links
    )


def _runs(rows: list[dict], seed_words: int) -> Iterator[dict]:
    """Merge links that are consecutive in both documents into runs."""
    links = unpack_buckets(rows, 4)
    doc_ids, source_ids, offsets, positions = links[:, np.lexsort(links[::-1])]
    is_run_start = change_mask(
        doc_ids, source_ids, offsets, positions - np.arange(len(positions))
    )
    doc_ids = doc_ids[is_run_start]
    starts = positions[is_run_start]
    ends = positions[np.roll(is_run_start, -1)] + seed_words
    order = np.lexsort((starts, doc_ids))
    runs = np.stack(
        [starts, ends, source_ids[is_run_start], starts + offsets[is_run_start]], axis=1
    )[order]
    for start, stop in itertools.pairwise(
        [*np.flatnonzero(change_mask(doc_ids)), len(runs)]
    ):
        yield {"runs": runs[start:stop].tobytes(), "doc_id": doc_ids[start]}
