"""Parse the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers in the model protobuf, followed by the model types supported for encoding.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _UNKNOWN_SURFACE = 3, 44
_ADDS_PREFIX, _TRIMS_SPACES = 3, 4
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class PieceModel:
    """A unigram or BPE model. Raises `ValueError` if it has user-defined pieces or pieces that span words."""

    def __init__(self, model_bytes: bytes):
        fields = list(_fields(model_bytes))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )

        self.pieces: list[str] = [entry[_PIECE_TEXT].decode() for entry in entries]
        self.scores: list[float] = [
            struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        self.kinds: list[int] = [
            entry.get(_PIECE_KIND, PieceType.NORMAL) for entry in entries
        ]
        self.normal_ids = {
            self.pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == PieceType.NORMAL
        }
        self.byte_ids = {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == PieceType.BYTE
        }
        self.unknown_id = self.kinds.index(PieceType.UNKNOWN)
        self.unknown_surface: bytes = trainer_spec.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        self.adds_prefix = bool(normalizer_spec.get(_ADDS_PREFIX, True))
        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE

        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if {PieceType.USER_DEFINED, PieceType.UNUSED} & set(self.kinds):
            raise ValueError("user-defined and unused pieces are not supported")
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.normal_ids
        ):
            raise ValueError("pieces that span words are not supported")
        if not set("".join(self.normal_ids)) <= self.normal_ids.keys():
            raise ValueError("every character of a piece must be a piece itself")


def with_whitespace_preserved(model_bytes: bytes) -> bytes:
    """Return the model configured to neither add nor trim spaces. Appended protobuf fields override earlier ones."""
    overrides = bytes([_ADDS_PREFIX << 3, False, _TRIMS_SPACES << 3, False])
    return model_bytes + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
