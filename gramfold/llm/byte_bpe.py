"""Byte-level BPE tokenization using a SentencePiece model built from a file of merge ranks.

SentencePiece merges characters and prefers high scores, so each byte is mapped to a printable
character. Each token becomes a piece made of those characters, with its negated rank as the score.
"""

import base64
import itertools
import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from gramfold.llm.batches import (
    broadcast,
    chunked_udf,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)
from gramfold.llm.piece_models import serialize_bpe_model
from gramfold.llm.words import concat_bytes
from gramfold.sources.filesystem import FileSystem

# Pre-tokenization pattern of the 50,000-token byte-level vocabularies. Merges never cross
# pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Visible ASCII bytes map to themselves. Any other byte maps to code point 256 + byte.
_CHARACTER_OF_BYTE = [
    byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)
]
_BYTE_OF_CHARACTER = {
    character: byte for byte, character in enumerate(_CHARACTER_OF_BYTE)
}
_UNKNOWN = "\N{REPLACEMENT CHARACTER}"

# Scores are 32-bit floats, which represent integers exactly up to this value.
_MAX_RANK = 1 << 24
_CACHED_BYTES = 8 << 20
_PRE_TOKENS_PER_LINE = 32


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a file with one Base64 token and its rank per line. The rank is also the token id."""
    fields = FileSystem(spark, path).read_note(path).split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in itertools.batched(fields, 2)
    }


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Validate the vocabulary and serialize it as a SentencePiece model."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= r < _MAX_RANK for r in ranks.values()
    ):
        raise ValueError(f"ranks must be distinct and between 0 and {_MAX_RANK}")
    tokens = sorted(filter(None, ranks), key=ranks.get)
    return serialize_bpe_model(
        ((_token_to_piece(token), -float(ranks[token])) for token in tokens), _UNKNOWN
    )


class ByteBpe:
    """Tokenizer that encodes and decodes columns with a fixed vocabulary, without a shuffle."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        self.model = serialize_model(read_ranks(spark, ranks_path))
        self._codec = broadcast(spark, _Codec(self.model, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without special tokens. Null or empty text yields no ids."""
        codec = self._codec
        return chunked_udf(lambda texts: codec.value.encode(texts), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null yields empty bytes, and an unknown id raises an error."""
        codec = self._codec
        return arrow_udf(lambda batch: codec.value.decode(batch), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one UDF, which needs half as many Python workers as two UDFs.

        Returns a struct of ``ids``, ``packed`` (the ids as little-endian uint32) and ``decoded``.
        """
        codec = self._codec
        schema = "ids array<int>, packed binary, decoded binary"
        return chunked_udf(lambda texts: codec.value.round_trip(texts), schema)(text)


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and the token count ``n_tokens``.

    Null text is treated as empty, and long texts are not truncated. Ties between merges of equal
    rank go to the leftmost. Every row is encoded, including duplicates, and no other column is
    read. Empty input returns an empty result. Existing columns with the same names are overwritten.
    """
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTER_OF_BYTE)


class _Codec:
    """Per-worker SentencePiece model with a cache of recent pre-tokens and their token ids.

    The cache is seeded with the empty string and the vocabulary, so a pre-token in the vocabulary
    encodes to a single token even if no sequence of merges would produce it.
    """

    def __init__(self, model: bytes, pattern: str):
        self._arguments = (model, pattern)
        self._split = regex.compile(pattern).findall
        self._slow_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "isolated"
        )
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(self._processor.unk_id()))
        self._ranks = -np.array(self._processor.get_score(piece_ids), np.int32)
        tokens = [None] * (self._ranks.max() + 1)
        for piece, rank in zip(self._processor.id_to_piece(piece_ids), self._ranks):
            tokens[rank] = piece.translate(_BYTE_OF_CHARACTER).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())
        vocab_tokens = pa.concat_arrays(
            [pa.array([b""]), self._tokens.take(self._ranks)]
        )
        vocab_ids = to_list_array(
            np.append(0, np.arange(len(vocab_tokens))), self._ranks
        )
        self._recent = self._vocabulary = (vocab_tokens, vocab_ids)

    def __reduce__(self):
        return type(self), self._arguments

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens = [
            pa.array(self._pre_tokens(text or ""), pa.binary())
            for text in texts.to_pylist()
        ]
        cached_keys, cached_ids = self._recent
        dict_array = pa.concat_arrays([cached_keys, *pre_tokens]).dictionary_encode()
        keys = dict_array.dictionary
        ids_by_key = pa.concat_arrays(
            [cached_ids, self._merge(keys[len(cached_keys) :])]
        )
        self._recent = (
            (keys, ids_by_key) if keys.nbytes <= _CACHED_BYTES else self._vocabulary
        )
        ids = ids_by_key.take(dict_array.indices[len(cached_keys) :])
        text_offsets = sizes_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        return to_list_array(
            ids.offsets.to_numpy()[text_offsets], ids.values.to_numpy()
        )

    def _pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens.

        Text with recently added Unicode characters falls back to the slow splitter, whose Unicode
        tables match tiktoken's.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._split(text)
        return [
            pre_token for pre_token, _ in self._slow_splitter.pre_tokenize_str(text)
        ]

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token, batching them into lines to reduce per-line overhead.

        Each pre-token is terminated by a tab. No piece contains a tab, so it blocks merges and
        encodes as the unknown id.
        """
        data, offsets = concat_bytes(pre_tokens)
        code_points = np.array(_CHARACTER_OF_BYTE, "<u2")[np.frombuffer(data, np.uint8)]
        delimited = (
            np.insert(code_points, offsets[1:], ord("\t")).tobytes().decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[::_PRE_TOKENS_PER_LINE].tolist()
        lines = (
            delimited[start:stop] for start, stop in itertools.pairwise([*starts, None])
        )
        pieces = np.fromiter(
            itertools.chain.from_iterable(map(self._processor.encode, lines)), int
        )
        tab_positions = np.flatnonzero(pieces == self._processor.unk_id())
        ends = tab_positions - np.arange(len(tab_positions))
        return to_list_array(
            np.append(0, ends), self._ranks[np.delete(pieces, tab_positions)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array([self._bytes_of(ids.values) for ids in id_lists], pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode(texts)
        packed = [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
        return to_struct_array(
            ids=id_lists, packed=packed, decoded=self.decode(id_lists)
        )

    def _bytes_of(self, ids: pa.Array | None) -> bytes:
        if not ids:
            return b""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return concat_bytes(tokens)[0]
