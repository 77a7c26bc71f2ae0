"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

# Field numbers of the model file's protobuf messages.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. In ``text``, the whitespace marker is replaced with a plain space."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    begin_id: int
    end_id: int
    unknown_text: str


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a model from the bytes of a ``.model`` file.

    Raises:
        ValueError: the model is not BPE with byte fallback, or applies any normalisation other
            than prepending a space.
    """
    fields = list(_fields(content))
    trainer, normaliser = (
        dict(_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALISER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    begin_id = trainer.get(_BEGIN_ID, 1)
    end_id = trainer.get(_END_ID, 2)
    unsupported = {
        "a type other than merges": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "no begin or end id": max(begin_id, end_id) >= len(pieces),
        "a character map": normaliser.get(_CHARACTER_MAP),
        "squeezed spaces": normaliser.get(_SQUEEZE_SPACES, True),
        "no leading space": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ADD_SPACE, True),
        "unmarked spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "pieces across words": any(" " in piece.text.lstrip(" ") for piece in pieces),
        "special pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if found := [feature for feature, is_present in unsupported.items() if is_present]:
        raise ValueError(f"Cannot encode with a model that has {', '.join(found)}")
    unknown_text = trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode()
    return PieceModel(pieces, begin_id, end_id, unknown_text)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceType(fields.get(_KIND, PieceType.NORMAL)))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    stream = BytesIO(message)
    fixed_sizes = {1: 8, 5: 4}
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                fixed_sizes.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while True:
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value
        shift += 7
