import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.errors import PythonException

from gramfold.llm import byte_bpe, queries
from gramfold.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    encode_documents,
    read_ranks,
    serialize_model,
)
from gramfold.llm.piece_models import resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import helpers
from tests.llm.helpers import EDGE_CASE_TEXTS, table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
TINY_RANKS = SINGLE_BYTES | {b"aa": 300, b"bc": 301, b"ab": 302, b"xyz": 400}


@pytest.fixture
def tiny(spark, tmp_path):
    lines = (
        f"{base64.b64encode(token).decode()} {rank}\n"
        for token, rank in TINY_RANKS.items()
    )
    (tmp_path / "tiny.tiktoken").write_text("".join(lines))
    return ByteBpe(spark, str(tmp_path / "tiny.tiktoken"))


def assert_matches_tiktoken(spark, folder, docs):
    ranks = read_ranks(spark, resolve_tokenizer_path(queries.BPE_VOCABULARY))
    reference = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in docs:
        ids = reference.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    data_dir = helpers.write_data_dir(folder, documents=docs)
    assert_same_rows(queries.byte_bpe(spark, data_dir), expected)


def test_token_ids_match_tiktoken_and_round_trip(spark, medium_dir, tmp_path):
    fragments = [*" \n\t\x00\x1c\x85 ▁�﻿'1²é中\U0001f600", "'s", "  ", "the", "<unk>"]
    rng = random.Random(2)
    random_docs = [
        (n, "".join(rng.choices([*fragments, "<|endoftext|>"], k=30)))
        for n in range(1000)
    ]
    sample_docs = helpers.read_rows(medium_dir, "documents", "doc_id", "text")
    assert_matches_tiktoken(
        spark, tmp_path, [*EDGE_CASE_TEXTS, *random_docs, *sample_docs]
    )


def test_unicode_pretokenization_matches_tiktoken(spark, tmp_path):
    blocks = [block for block in range(0, 0x34000, 256) if not 0xD800 <= block < 0xE000]
    docs = [
        (b, "".join(f"{chr(codepoint)}'s" for codepoint in range(b, b + 256)))
        for b in blocks
    ]
    assert_matches_tiktoken(spark, tmp_path, docs)


def test_merges_by_rank_then_leftmost_and_preserves_whole_tokens(spark, tiny):
    docs_df = table(spark, [(1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzz"), (5, None)])
    encoded_df = encode_documents(docs_df, tiny).select(
        "doc_id", "ids", tiny.decode("ids")
    )
    assert_same_rows(
        encoded_df,
        [
            (1, [97, 301], b"abc"),
            (2, [300, 97], b"aaa"),
            (3, [400], b"xyz"),
            (4, list(b"xyzz"), b"xyzz"),
            (5, [], b""),
        ],
    )


@pytest.mark.parametrize("cached_bytes", [0, 1 << 20])
def test_token_ids_are_independent_of_cache_state(monkeypatch, cached_bytes):
    monkeypatch.setattr(byte_bpe, "_CACHED_BYTES", cached_bytes)
    codec = byte_bpe._Codec(serialize_model(TINY_RANKS), "[^ ]*")
    expected = {
        "xa bx": [120, 97, 98, 120],
        "xyz a\ta": [400, 97, 9, 97],
        "": [],
        "aaa": [300, 97],
    }
    for texts in (list(expected), list(expected)[::-1], [""], ["aaa", "aaa"]):
        assert codec.encode(pa.array(texts)).to_pylist() == [
            expected[text] for text in texts
        ]


def test_serialized_model_scores_by_negated_rank_and_skips_normalization():
    model = sentencepiece.SentencePieceProcessor(
        model_proto=serialize_model(TINY_RANKS)
    )
    assert model.get_score(model.piece_to_id("bc")) == -301
    assert model.normalize("  ﬁ  A ") == "  ﬁ  A "


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(spark, tiny):
    assert (
        table(spark, [(None,)], "ids array<int>").select(tiny.decode("ids")).first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        table(spark, [([299],)], "ids array<int>").select(tiny.decode("ids")).collect()


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 0}])
def test_rejects_incomplete_or_ambiguous_vocabularies(ranks):
    with pytest.raises(ValueError):
        serialize_model(ranks)


def test_handles_conflicting_column_names(spark, tiny):
    docs_df = helpers.with_conflicting_columns(table(spark, EDGE_CASE_TEXTS))
    helpers.assert_keeps_columns(encode_documents(docs_df, tiny), replaced=["ids"])
