"""Parse the vocabulary, scores and whitespace settings from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from typing import NamedTuple

# The character that SentencePiece uses to escape spaces.
SPACE_MARK = "\u2581"

# Piece types, the BPE model type, and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_MARK_SPACES = 5

_NUMBER, _SIZED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Spaces in ``text`` are unescaped."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A SentencePiece BPE model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    unknown_surface: str
    adds_space: bool
    trims_spaces: bool
    maps_characters: bool


def read_piece_model(content: bytes) -> PieceModel:
    """The model in a file's content. It is an error if more than merges and user-defined pieces decide its ids."""
    model = _fields(content)
    trainer, normalizer = (
        _parse_settings(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
    )
    pieces = [_parse_piece(_parse_settings(entry)) for entry in model[_PIECES]]
    if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
        raise ValueError("the model is not of the merging (BPE) type")
    if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_MARK_SPACES, True):
        raise ValueError("the model must mark spaces, and put them before words")
    if any(piece.kind == UNUSED for piece in pieces):
        raise ValueError("the model has unused pieces, which undo its merges")
    return PieceModel(
        pieces,
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        trims_spaces=bool(normalizer.get(_TRIM_SPACES, True)),
        maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
    )


def _parse_piece(entry: dict) -> Piece:
    [score] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
    text = entry[_TEXT].decode()
    kind = entry.get(_KIND, NORMAL)
    if kind == USER_DEFINED and " " in text:
        raise ValueError(
            f"the user-defined piece {text!r} has an unmarked space, so no text can match it"
        )
    return Piece(text.replace(SPACE_MARK, " "), score, kind)


def _parse_settings(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _NUMBER:
            value, offset = _read_varint(message, offset)
        elif tag & 7 == _SIZED or tag & 7 in _WIRE_TYPE_SIZES:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == _SIZED
                else (_WIRE_TYPE_SIZES[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("not a SentencePiece model file")
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
