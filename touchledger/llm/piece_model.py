"""Parse a SentencePiece model file into its vocabulary, normalisation settings and normalisation rules."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARKER = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The integer value of a byte piece, whose text has the form `<0x0A>`."""
        return int(self.text[1:-1], 16)


# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_REWRITES = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BYTE_PAIR = 1, 2


@dataclass(frozen=True)
class SentencePieceModel:
    """A parsed model with pieces indexed by id. Scores are BPE merge priorities if `merges`, else log probabilities."""

    pieces: tuple[Piece, ...]
    merges: bool
    unknown_surface: str
    rewrites: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> SentencePieceModel:
        model_fields = list(_fields(model_bytes))
        trainer_spec, normaliser_spec = (
            dict(
                _fields(
                    b"".join(
                        message
                        for number, message in model_fields
                        if number == spec_number
                    )
                )
            )
            for spec_number in (_TRAINER, _NORMALISER)
        )
        pieces = tuple(
            _parse_piece(dict(_fields(message)))
            for number, message in model_fields
            if number == _PIECES
        )
        if (
            trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BYTE_PAIR)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normaliser_spec.get(_ESCAPE_SPACES, True)
            or any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            )
        ):
            raise ValueError(
                "Supported are unigram and BPE models with leading space marks and no custom pieces."
            )
        return cls(
            pieces,
            merges=trainer_spec.get(_MODEL_TYPE) == _BYTE_PAIR,
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            rewrites=normaliser_spec.get(_REWRITES, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
