"""Resolve tokenizer file paths and serialise SentencePiece models from a list of pieces."""

import os
import struct
from collections.abc import Iterable

from gramfold.sources.filesystem import join

TOKENIZER_SETTING = "TOKENIZER_DIR"

# Field numbers and enum values of SentencePiece's protocol buffer messages.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    if tokenizer_dir is not None:
        return join(tokenizer_dir, filename)
    if TOKENIZER_SETTING not in os.environ:
        raise ValueError(
            f"pass the folder that holds {filename}, or set {TOKENIZER_SETTING}"
        )
    return join(f"file://{os.path.abspath(os.environ[TOKENIZER_SETTING])}", filename)


def serialize_bpe_model(pieces: Iterable[tuple[str, float]], unk_token: str) -> bytes:
    """Serialise a BPE model that merges the highest-scoring piece first, without normalisation."""
    entries = [
        _encode_field(_PIECE_TEXT, text) + _encode_field(_PIECE_SCORE, score)
        for text, score in pieces
    ]
    entries.append(
        _encode_field(_PIECE_TEXT, unk_token)
        + _encode_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer_spec = _encode_field(_NORMALIZER_NAME, "identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, entry) for entry in entries)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE_MODEL))
        + _encode_field(_MODEL_NORMALIZER, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
