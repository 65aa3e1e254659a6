"""Remove passages that exactly or approximately duplicate an earlier document (seed-chain-align).

Each seed is joined only to its first occurrence, so a passage shared by a million documents yields
a million links rather than all pairs. Each document's links are chained, and only the words around
each chain are fetched from the source document for alignment.

The first occurrences of a passage's seeds may all be in documents that contain only fragments of
it. So wherever two shared runs span a passage-length range that is not yet removed, that range is
aligned with each earlier document containing both runs, until it is removed or no sources remain.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct, xxhash64

from gramfold.functions.aggregates import aliased_exprs
from gramfold.llm.batches import chunked_udf, map_chunks
from gramfold.llm.chaining import Match, align_chain, chain_matches
from gramfold.llm.id_filter import prefilter_by_key
from gramfold.llm.shared_runs import (
    change_mask,
    flat_map_groups,
    decode_runs,
    find_shared_runs,
)
from gramfold.llm.shared_spans import BLOCKS, pack_blocks, find_shared_spans
from gramfold.llm.spans import remove_spans, merge_spans
from gramfold.llm.tables import store, store_with_cleanup
from gramfold.llm.words import TokenizedChunk, hash_windows
from gramfold.scale.joins import lookup_join
from gramfold.scale.key_filter import flag_candidate_rows

_REQUESTS_PER_SLICE = 256
_DOUBTS_PER_BATCH = 128
_SOURCES_PER_BATCH = 512

# Block size in words. Shared runs are keyed by the block of their first occurrence.
_BLOCK_WORDS = 32

_CHAINS = (
    "doc_id bigint, source_id bigint, source_from int, source_to int, matches binary"
)
_EXCERPTS = (
    "doc_id bigint, source_id bigint, source_from int, matches binary, words binary"
)
_WINDOWS = (
    "pair bigint, doc_id bigint, start int, head_end int, tail_start int, end int, uncut binary, "
    "slices bigint, digest bigint, origin int, words binary"
)
_FOUND = (
    "doc_id bigint, digest bigint, found array<struct<"
    "first_word: int, n_words: int, source_id: bigint, source_first_word: int, identity: double>>"
)
_RESULT = (
    "text string, n_removed_words bigint, passages array<struct<start: int, end: int, "
    "first_word: int, n_words: int, source_id: bigint, source_first_word: int, identity: double>>"
)


class PassageConfig(NamedTuple):
    """Thresholds and seed length for detecting duplicate passages.

    Every n-gram of ``seed_words`` words is a seed. An alignment begins and ends with four exactly
    matching words, because fewer cannot offset an edit penalty. A passage therefore shares a seed
    with its source at each end.
    """

    min_words: int = 50
    min_identity: float = 0.75
    max_gap: int = 30
    seed_words: int = 4


def remove_repeated_passages(
    docs: DataFrame, settings: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. Adds ``n_removed_words`` and
    ``passages``. Each passage records its range in the original text (in code points and words),
    its source, and its ``identity``, the fraction of words that need no edit. Duplicates within a
    document are kept. Repetitive text has no unique alignment and, in rare cases, is only partially
    removed.

    Null and empty texts are unchanged, and long texts are searched in full. Rows with a null id are
    excluded from matching. Rows with the same id are not compared with each other, and each gets
    its own result. Empty input yields an empty result. Other columns are preserved, and the new
    columns replace any with the same names.
    """
    texts = docs.selectExpr("text", "CAST(doc_id AS BIGINT)").where(
        "doc_id IS NOT NULL"
    )
    passages = store_with_cleanup(
        docs.sparkSession, "passages", lambda: _find_passages(texts, settings)
    )

    flagged = flag_candidate_rows(
        docs.selectExpr("struct(*) AS row", "CAST(doc_id AS BIGINT)"), passages
    )
    candidates = flagged.where("wanted").withColumn("digest", xxhash64("row.text"))
    deduplicated = lookup_join(candidates, passages, ["doc_id", "digest"]).select(
        "row",
        chunked_udf(_remove_passages, _RESULT)("row.text", "found").alias("result"),
    )
    unchanged = flagged.where("NOT wanted").selectExpr(
        "row", f"CAST(struct(row.text, 0, array()) AS struct<{_RESULT}>) AS result"
    )
    other_fields = col("row").dropFields("text", "n_removed_words", "passages")
    return (
        deduplicated.union(unchanged)
        .withColumn("row", other_fields)
        .select("row.*", "result.*")
    )


def _find_passages(texts: DataFrame, settings: PassageConfig) -> DataFrame:
    """Collect each text's duplicate passages into ``found``.

    Each step deletes its intermediate tables before the next one starts.
    """
    spark = texts.sparkSession
    text_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    runs = store_with_cleanup(
        spark, "runs", lambda: find_shared_runs(texts, settings.seed_words, text_bytes)
    )
    first_pass = store_with_cleanup(
        spark, "passages", lambda: _find_in_first_sources(texts, runs, settings)
    )
    passages = first_pass.union(
        _find_in_other_sources(texts, runs, first_pass, text_bytes, settings)
    )
    passages = passages.where("size(found) > 0").groupBy("doc_id", "digest")
    return passages.agg(*aliased_exprs(found="flatten(collect_set(found))"))


def _join_texts(texts: DataFrame, df: DataFrame) -> DataFrame:
    """Join on ``doc_id``, prepending the text and a digest to distinguish texts with the same id."""
    joined = lookup_join(prefilter_by_key(texts, df), df, ["doc_id"], "inner")
    return joined.select("text", xxhash64("text").alias("digest"), *df.columns)


def _iter_rows(*columns: pa.Array) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _find_in_first_sources(
    texts: DataFrame, runs: DataFrame, settings: PassageConfig
) -> DataFrame:
    """Find passages by aligning each text with the documents where its seeds first occur."""

    def align_chunk(texts: pa.Array, *columns: pa.Array) -> list[dict]:
        rows = []
        for hashes, (digest, doc_id, doc_excerpts) in zip(
            _hashes_by_text(TokenizedChunk(texts)), _iter_rows(*columns)
        ):
            passages = _drop_nested_passages(
                p for e in doc_excerpts for p in _align_excerpt(hashes, e, settings)
            )
            rows.append({"doc_id": doc_id, "digest": digest, "found": list(passages)})
        return rows

    chains = map_chunks(
        runs, lambda *columns: list(_build_chain_rows(*columns, settings)), _CHAINS
    )
    excerpt_expr = "struct(source_id, source_from, matches, words)"
    excerpts = _fetch_source_excerpts(store(chains, "chains"), texts).groupBy("doc_id")
    excerpts = store(
        excerpts.agg(*aliased_exprs(excerpts=f"collect_list({excerpt_expr})")),
        "excerpts",
    )
    return map_chunks(_join_texts(texts, excerpts), align_chunk, _FOUND)


def _build_chain_rows(
    runs: pa.Array, doc_ids: pa.Array, settings: PassageConfig
) -> Iterator[dict]:
    """Yield one row per candidate chain, with the source range needed to align it."""
    for encoded_runs, doc_id in _iter_rows(runs, doc_ids):
        runs_by_source = defaultdict(list)
        matches = defaultdict(list)
        for run in decode_runs(encoded_runs):
            if run[2] < doc_id:
                runs_by_source[run[2]].append(run)
        for source_id, source_runs in runs_by_source.items():
            if (
                len(source_runs) == 1
                and source_runs[0][1] - source_runs[0][0] < settings.min_words
            ):
                continue
            for group in _group_runs_by_gap(
                source_runs, settings.min_words, settings.min_words
            ):
                matches[source_id] += [
                    Match(start, end, pos, pos + end - start)
                    for start, end, _, pos in group
                ]
        for source_id, chain in _select_candidate_chains(matches, settings):
            yield {
                "doc_id": doc_id,
                "source_id": source_id,
                "source_from": max(chain[0].source_start - settings.min_words, 0),
                "source_to": chain[-1].source_end + settings.min_words,
                "matches": np.array(chain, np.int32).tobytes(),
            }


def _group_runs_by_gap(runs: list, apart: int, min_length: float) -> Iterator[list]:
    """Split sorted runs at gaps over ``apart``; yield groups spanning ``min_length`` words or more."""
    group_start = end = 0
    for index, run in enumerate(runs, 1):
        end = max(end, run[1])
        if index == len(runs) or runs[index][0] - end > apart:
            if end - runs[group_start][0] >= min_length:
                yield runs[group_start:index]
            group_start = index


def _primary_chains(
    matches: dict[int, list[Match]], settings: PassageConfig
) -> Iterator[tuple[int, list[Match]]]:
    """Chain the matches for each source, dropping chains covered by a longer one.

    A chain too short to be a passage may still extend into one, because adjacent seeds can belong
    to other sources. It covers only chains from the same source, within its alignment range.
    """
    by_source = matches.items()
    chains = [
        (source_id, chain)
        for source_id, group in by_source
        for chain in chain_matches(group)
    ]
    chains.sort(key=lambda item: item[1][0].start - item[1][-1].end)

    passage_mask = 0
    source_masks = defaultdict(int)
    margin = settings.min_words // 2
    for source_id, chain in chains:
        start, end = chain[0].start, chain[-1].end
        span_mask = _range_bitmask(start, end)
        if span_mask not in (
            span_mask & passage_mask,
            span_mask & source_masks[source_id],
        ):
            source_masks[source_id] |= _range_bitmask(
                max(start - margin, 0), end + margin
            )
            if end - start >= settings.min_words:
                for match in chain:
                    passage_mask |= _range_bitmask(match.start, match.end)
            yield source_id, chain


def _range_bitmask(start: int, end: int) -> int:
    """Return a bitmask for the word range ``[start, end)``."""
    return (1 << end) - (1 << start)


def _select_candidate_chains(
    matches: dict[int, list[Match]], settings: PassageConfig
) -> Iterator[tuple[int, list[Match]]]:
    """Yield the primary chains, plus enough single-match chains to cover all exact passages.

    A chain can misalign in repetitive text, so only its first match is guaranteed to extend fully.
    """
    chain_heads = set()
    for source_id, chain in _primary_chains(matches, settings):
        chain_heads.add((chain[0], source_id))
        yield source_id, chain
    for source_id, chain in _exact_chains(matches, settings):
        if (chain[0], source_id) not in chain_heads:
            yield source_id, chain


def _exact_chains(
    matches: dict[int, list[Match]], settings: PassageConfig
) -> list[tuple[int, list[Match]]]:
    long_matches = sorted(
        (match, source_id)
        for source_id, source_matches in matches.items()
        for match in source_matches
        if match.length >= settings.min_words
    )
    return [(source_id, [match]) for match, source_id in _minimal_cover(long_matches)]


def _minimal_cover(matches: list[tuple[Match, int]]) -> list[tuple[Match, int]]:
    """Reduce sorted ``(match, source_id)`` pairs to a minimal subset covering the same words."""
    cover = []
    for match, source_id in matches:
        if not cover or cover[-1][0].end < match.end:
            if len(cover) > 1 and match.start <= cover[-2][0].end:
                cover.pop()
            cover.append((match, source_id))
    return cover


def _fetch_source_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each chain's source words, salting frequently requested sources to limit skew."""
    slice_count_exprs = aliased_exprs(slices=f"ceil(count(*) / {_REQUESTS_PER_SLICE})")
    slice_counts = store(chains.groupBy("source_id").agg(*slice_count_exprs), "sources")
    request_expr = "struct(doc_id, source_id, source_from, source_to, matches)"
    requests = (
        lookup_join(chains, slice_counts, ["source_id"], "inner")
        .groupBy(
            "source_id", *aliased_exprs(slice="pmod(xxhash64(doc_id, matches), slices)")
        )
        .agg(*aliased_exprs(requests=f"collect_list({request_expr})"))
    )
    requested_docs = slice_counts.withColumnRenamed("source_id", "doc_id")
    sources = (
        lookup_join(
            prefilter_by_key(texts, requested_docs), requested_docs, ["doc_id"], "inner"
        )
        .distinct()
        .selectExpr(
            "doc_id AS source_id", "text", "explode(sequence(0, slices - 1)) AS slice"
        )
    )
    joined = sources.join(requests, ["source_id", "slice"]).select("text", "requests")
    return map_chunks(joined, _extract_excerpts, _EXCERPTS)


def _extract_excerpts(texts: pa.Array, requests: pa.Array) -> list[dict]:
    words, rows = TokenizedChunk(texts), []
    for hashes, source_requests in zip(_hashes_by_text(words), requests.to_pylist()):
        for request in source_requests:
            excerpt = hashes[request["source_from"] : request["source_to"]]
            rows.append({**request, "words": excerpt.tobytes()})
    return rows


def _hashes_by_text(words: TokenizedChunk) -> list[np.ndarray]:
    return np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])


def _find_in_other_sources(
    texts: DataFrame,
    runs: DataFrame,
    first: DataFrame,
    text_bytes: int,
    settings: PassageConfig,
) -> DataFrame:
    """Find passages in spans of shared runs left unresolved by the first-pass results, ``first``."""

    def build_windows(texts: pa.Array, *columns: pa.Array) -> list[dict]:
        rows = []
        for hashes, (digest, _, doc_spans, cuts) in zip(
            _hashes_by_text(TokenizedChunk(texts)), _iter_rows(*columns)
        ):
            retained = _retained_word_mask(
                cuts or [[]], max(span["end"] for span in doc_spans)
            )
            for span in doc_spans:
                span["uncut"] = (
                    retained[span["start"] : span["end"]] if span["in_doubt"] else None
                )
                origin = max(span["start"] - settings.min_words, 0)
                words = hashes[origin : span["end"] + settings.min_words].tobytes()
                rows.append(
                    {**span, "digest": digest, "origin": origin, "words": words}
                )
        return rows

    # Every seed in a passage has another within min_words + max_gap words. Their distance in the
    # source can differ by up to max_gap in either direction.
    max_distance = settings.min_words + settings.max_gap
    max_gap = settings.max_gap
    min_length = min(
        settings.min_words - max_gap, settings.min_words * settings.min_identity
    )
    cuts = first.groupBy("doc_id").agg(*aliased_exprs(cuts="collect_set(found)"))
    joined = lookup_join(runs, cuts, ["doc_id"]).select("runs", "doc_id", "cuts")
    blocks = map_chunks(
        joined,
        lambda *c: pack_blocks(
            list(_build_candidate_blocks(*c, max_gap, min_length)),
            max_distance + max_gap,
        ),
        BLOCKS,
    )
    spans = find_shared_spans(
        store(blocks, "blocks"),
        text_bytes,
        min_length,
        settings.min_words,
        max_distance,
    )
    spans = spans.groupBy("doc_id").agg(
        collect_list(struct(*spans.columns)).alias("spans")
    )
    spans = spans.join(cuts, "doc_id", "left")
    windows = map_chunks(
        _join_texts(texts, store(spans, "doubts")), build_windows, _WINDOWS
    )

    # Resolve each target window in one slice of its pair, but replicate the sources to every slice.
    salted = windows.withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    ).withColumn(
        "uncut", expr("if(slice = pmod(xxhash64(doc_id, words), slices), uncut, NULL)")
    )
    return flat_map_groups(
        salted,
        ["pair", "slice"],
        lambda group: _resolve_windows(group, settings),
        _FOUND,
    )


def _build_candidate_blocks(
    runs: pa.Array, doc_ids: pa.Array, cuts: pa.Array, max_gap: int, shortest: float
) -> Iterator[tuple]:
    """Yield the blocks of each run group that could contain a passage, for ``pack_blocks``."""
    group_ids = itertools.count()
    for doc_runs, doc_id, passages_by_text in _iter_rows(runs, doc_ids, cuts):
        doc_runs = decode_runs(doc_runs)
        retained = (
            _retained_word_mask(
                passages_by_text or [[]], max(run[1] for run in doc_runs)
            )
            + b"\1"
        )
        for group, group_id in zip(
            _group_runs_by_gap(doc_runs, max_gap, shortest), group_ids
        ):
            for start, end, key in _merge_runs_into_blocks(group):
                next_retained = retained.find(1, start) - start
                yield group_id, doc_id, start, end, hash(key), key[
                    0
                ] < doc_id, next_retained


def _merge_runs_into_blocks(runs: list[list[int]]) -> list[list]:
    """Convert runs to sorted ``[start, end, (source_id, source_block)]``, merging neighbours."""
    segments = []
    for start, end, source_id, source_start in runs:
        while start < end:
            block, offset = divmod(source_start, _BLOCK_WORDS)
            step = _BLOCK_WORDS - offset
            segments.append((start, min(start + step, end), (source_id, block)))
            start = start + step
            source_start = source_start + step
    blocks, last_by_key = [], {}
    for start, end, key in sorted(segments):
        if key in last_by_key and start - last_by_key[key][0] < 2 * _BLOCK_WORDS:
            last_by_key[key][1] = max(last_by_key[key][1], end)
        else:
            last_by_key[key] = [start, end, key]
            blocks.append(last_by_key[key])
    return blocks


def _retained_word_mask(passages_by_text: list[list[dict]], size: int) -> bytes:
    """Return a mask of the word positions retained by at least one of the texts sharing an id."""
    retained = np.ones((len(passages_by_text), size), np.bool_)
    for mask, passages in zip(retained, passages_by_text):
        for passage in passages:
            mask[passage["first_word"] :][: passage["n_words"]] = False
    return retained.any(axis=0).tobytes()


class _Window:
    """A span's words and context, with a mask of unresolved words and the passages found so far."""

    def __init__(self, row: dict, seed_words: int):
        self.doc_id = row["doc_id"]
        self.digest = row["digest"]
        self.origin = row["origin"]
        self.head_end = row["head_end"] - self.origin
        self.tail_start = row["tail_start"] - self.origin
        self.packed = row["words"]
        self.words = np.frombuffer(row["words"], np.uint32)
        self._seed_words, self._seeds = seed_words, None
        mask = (
            bytes(row["start"] - self.origin)
            + (row["uncut"] or b"")
            + bytes(len(self.words))
        )
        self.uncut = np.frombuffer(mask, np.bool_)[: len(self.words)].copy()
        self.found, self.aligned = [], {}

    @property
    def seeds(self) -> np.ndarray:
        if self._seeds is None:
            size = self._seed_words
            self._seeds = hash_windows(self.words, size)[
                : max(len(self.words) - size + 1, 0)
            ]
        return self._seeds


def _resolve_windows(rows: list[dict], settings: PassageConfig) -> Iterator[dict]:
    """Align each unresolved window with earlier ones until no more of its words can be removed."""
    rows.sort(key=itemgetter("doc_id", "start", "end", "digest"))
    targets = [_Window(row, settings.seed_words) for row in rows if row["uncut"]]
    unique_rows = {}
    for row in rows:
        unique_rows.setdefault(row["words"], row)

    pending = [target for target in targets if len(target.words) >= settings.min_words]
    for batch in itertools.batched(unique_rows.values(), _SOURCES_PER_BATCH):
        pending = [
            target
            for target in pending
            if target.doc_id > batch[0]["doc_id"] and target.uncut.any()
        ]
        if not pending:
            break
        sources = [_Window(row, settings.seed_words) for row in batch]
        source_ids = np.array([source.doc_id for source in sources])
        query_batches = itertools.batched(
            (target.words for target in pending), _DOUBTS_PER_BATCH
        )
        source_words = [source.words for source in sources]
        for target, word_counts in zip(
            pending,
            (c for queries in query_batches for c in _counts(queries, source_words)),
        ):
            prior_counts = _occurrence_indices(target.words)
            overlap = (
                word_counts[: np.searchsorted(source_ids, target.doc_id)] > prior_counts
            ).sum(axis=1)
            candidates = np.flatnonzero(
                overlap >= settings.min_words * settings.min_identity
            )
            if len(candidates):
                candidates = candidates[np.argsort(-overlap[candidates], kind="stable")]
                _align_best_sources(
                    target,
                    [sources[i] for i in candidates],
                    word_counts[candidates] > 0,
                    settings,
                )
    for target in targets:
        passages = list(_drop_nested_passages(target.found))
        yield {"doc_id": target.doc_id, "digest": target.digest, "found": passages}


def _align_best_sources(
    target: _Window,
    sources: list[_Window],
    has_word: np.ndarray,
    settings: PassageConfig,
) -> None:
    """Align sources greedily, each time choosing the one that could remove the most words.

    The first source often covers everything, so the others are scored only if words remain.
    """

    def estimate_coverage(subset: slice) -> np.ndarray:
        (seed_counts,) = _counts(
            [target.seeds], [source.seeds for source in sources[subset]]
        )
        return _coverage_upper_bound(
            target, has_word[subset], seed_counts > 0, settings
        )

    coverage = estimate_coverage(np.s_[:1])
    if coverage[0, target.uncut].all():
        coverage[0] = False
        _align_windows(target, sources[0], settings)
    if len(sources) > 1 and target.uncut.any():
        coverage = np.vstack([coverage, estimate_coverage(np.s_[1:])])
    while (gains := coverage[:, target.uncut].sum(axis=1)).any():
        coverage[gains.argmax()] = False
        _align_windows(target, sources[gains.argmax()], settings)


def _occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    prior_counts = np.empty(len(values), np.int32)
    prior_counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return prior_counts


def _counts(
    queries: Sequence[np.ndarray], sources: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield a count matrix for each query, with a row per source and a column per query value."""
    bounds = list(itertools.accumulate(map(len, queries), initial=0))
    codes, _ = pd.factorize(np.concatenate([*queries, *sources]))
    # Codes follow first appearance, so values absent from all queries come last and can share a code.
    other_code = codes[: bounds[-1]].max(initial=0) + 1
    source_indices = np.repeat(np.arange(len(sources)), list(map(len, sources)))
    flat_indices = (
        np.minimum(codes[bounds[-1] :], other_code) * len(sources) + source_indices
    )
    counts = np.zeros((other_code + 1, len(sources)), np.int32)
    np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
    for start, stop in itertools.pairwise(bounds):
        yield counts[codes[start:stop]].T


def _coverage_upper_bound(
    target: _Window, has_word: np.ndarray, has_seed: np.ndarray, settings: PassageConfig
) -> np.ndarray:
    """Return a mask per source of the words a passage from the span's head to its tail could cover.

    A passage must start and end with a source seed, and each word missing from the source is an edit.
    """
    min_words = settings.min_words
    prefix_scores = np.zeros((len(has_word), len(target.words) + 1))
    np.cumsum(has_word - settings.min_identity, axis=1, out=prefix_scores[:, 1:])
    starts = np.full_like(prefix_scores, np.inf)
    ends = np.full_like(prefix_scores, -np.inf)
    seed_starts = np.s_[:, : -settings.seed_words]
    seed_ends = np.s_[:, settings.seed_words :]
    np.copyto(starts[seed_starts], prefix_scores[seed_starts] - 1e-9, where=has_seed)
    np.copyto(ends[seed_ends], prefix_scores[seed_ends], where=has_seed)
    starts[:, target.head_end :], ends[:, : target.tail_start + 1] = np.inf, -np.inf

    starts = starts[:, :-min_words]
    ends = np.maximum.accumulate(ends[:, ::-1], 1)[:, ::-1][:, min_words:]
    # Flag positions where the next ``min_words`` words can belong to a single passage.
    feasible = np.zeros((len(has_word), min_words + len(target.words)), np.int32)
    feasible[:, min_words : min_words + ends.shape[1]] = (
        np.minimum.accumulate(starts, 1) <= ends
    )
    feasible = feasible.cumsum(axis=1)
    return feasible[:, min_words:] > feasible[:, :-min_words]


def _align_windows(target: _Window, source: _Window, settings: PassageConfig) -> None:
    """Record the passages that ``target`` shares with ``source`` and mark their words as removed.

    Alignments are cached for reuse by identical windows, such as those in periodic text.
    """
    cache_key, chain_passages = target.packed, []
    for passages in source.aligned.get(
        cache_key, _passages_by_chain(target, source, settings)
    ):
        chain_passages.append(passages)
        for match in passages:
            source_fields = (
                source.doc_id,
                source.origin + match.source_start,
                match.identity,
            )
            target.found.append(
                (target.origin + match.start, match.length, *source_fields)
            )
            target.uncut[match.start : match.end] = False
        if not target.uncut.any():
            return
    source.aligned[cache_key] = list(filter(None, chain_passages))


def _passages_by_chain(
    target: _Window, source: _Window, settings: PassageConfig
) -> Iterator[list]:
    """Yield each chain's passages, starting with exact passages because they need no chaining."""
    matches = _find_exact_matches(target.seeds, source.seeds, settings.seed_words)
    # A passage is also bounded by two seeds in the source, where it is shorter by at most its edits.
    if (
        not matches.size
        or np.ptp(matches[2:]) < settings.min_words * settings.min_identity
    ):
        return
    long_matches = matches[:, matches[1] - matches[0] >= settings.min_words]
    long_matches = long_matches[:, change_mask(np.maximum.accumulate(long_matches[1]))]
    words = target.words.tolist()
    source_words = source.words.tolist()
    chains = itertools.chain.from_iterable(
        build_chains({source.doc_id: list(map(Match, *columns.tolist()))}, settings)
        for build_chains, columns in (
            (_exact_chains, long_matches),
            (_primary_chains, matches),
        )
    )
    for _, chain in chains:
        yield list(_align_passages(words, source_words, chain, settings))


def _find_exact_matches(
    seeds: np.ndarray, source_seeds: np.ndarray, size: int
) -> np.ndarray:
    """Return all exact matches between two short texts, sorted, with one row per ``Match`` field."""
    # The matrix is padded by one cell per side; a diagonal step is ``stride`` cells when flattened.
    width = len(source_seeds) + 2
    stride = len(source_seeds) + 3
    equal = np.zeros((len(seeds) + 2, width), np.bool_)
    np.equal(seeds[:, None], source_seeds, out=equal[1:-1, 1:-1])
    edges = np.flatnonzero(equal.ravel()[stride:] != equal.ravel()[:-stride])
    edges = edges[np.argsort(edges % stride, kind="stable")].reshape(-1, 2).T
    columns = np.concatenate(np.divmod(edges, width))
    columns[1::2] += size - 1
    return columns[:, np.lexsort(columns[::-1])]


def _remove_passages(texts: pa.Array, candidates: pa.Array) -> list[dict]:
    words = TokenizedChunk(texts)
    records = [
        (row, *passage)
        for row, row_candidates in enumerate(candidates.to_pylist())
        for passage in _drop_nested_passages(
            tuple(candidate.values()) for candidate in row_candidates or ()
        )
    ]
    rows, word_starts, lengths = (
        np.array([record[:3] for record in records], np.int64).reshape(-1, 3).T
    )
    chunk_offsets = words.bounds[rows] + word_starts
    starts, ends = words.characters(chunk_offsets, chunk_offsets + lengths)
    passages = [
        (start, end, *record[1:])
        for start, end, record in zip(starts.tolist(), ends.tolist(), records)
    ]

    results = []
    row_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    for text, row_slice in zip(
        texts.to_pylist(), map(slice, row_bounds, row_bounds[1:])
    ):
        removed = merge_spans(
            word_starts[row_slice], word_starts[row_slice] + lengths[row_slice]
        )
        results.append(
            {
                "text": text
                and remove_spans(
                    text, *merge_spans(starts[row_slice], ends[row_slice])
                ),
                "n_removed_words": (removed[1] - removed[0]).sum(),
                "passages": passages[row_slice],
            }
        )
    return results


def _drop_nested_passages(passages: Iterable[tuple]) -> Iterator[tuple]:
    """Yield passages not contained in another, in order. Ties keep the earliest source."""
    max_end = 0
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], *p[2:])):
        if (end := passage[0] + passage[1]) > max_end:
            max_end = end
            yield passage


def _align_excerpt(
    hashes: np.ndarray, excerpt: dict, settings: PassageConfig
) -> Iterator[tuple]:
    """Yield a chain's passages as ``(first_word, n_words, source_id, source_first_word, identity)``."""
    matches = np.frombuffer(excerpt["matches"], np.int32).reshape(
        -1, len(Match._fields)
    )
    origin = max(int(matches[0, 0]) - settings.min_words, 0)
    source_origin = excerpt["source_from"]
    relative_matches = matches - Match(origin, origin, source_origin, source_origin)
    for match in _align_passages(
        hashes[origin : matches[-1, 1] + settings.min_words].tolist(),
        np.frombuffer(excerpt["words"], np.uint32).tolist(),
        [Match(*row) for row in relative_matches.tolist()],
        settings,
    ):
        source_fields = excerpt["source_id"], source_origin + match.source_start
        yield origin + match.start, match.length, *source_fields, match.identity


def _align_passages(
    words: list[int],
    source_words: list[int],
    chain: list[Match],
    settings: PassageConfig,
) -> Iterator[Match]:
    for match in align_chain(
        words, source_words, chain, settings.max_gap, settings.min_identity
    ):
        if (
            match.length >= settings.min_words
            and match.identity >= settings.min_identity
        ):
            yield match
