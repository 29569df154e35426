"""Parse the vocabulary and normalisation settings from a SentencePiece ``.model`` protobuf file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers used here, by message, then the enum values of the supported algorithms.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_BLANK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_REWRITE_RULES = 2
_LEADING_BLANK = 3
_SQUEEZE_BLANKS = 4
_ESCAPE_BLANKS = 5
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. In its `text`, each `SPACE_SYMBOL` is replaced with a plain space."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class Model:
    pieces: list[Piece]
    merges_pairs: bool
    byte_fallback: bool
    unknown_surface: bytes
    rewrite_rules: bytes
    leading_blank: bool
    squeeze_blanks: bool

    def ids(self, kind: PieceKind) -> dict[str, int]:
        return {
            piece.text: idx
            for idx, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def parse_model(content: bytes) -> Model:
    """Parse a unigram or BPE model that marks whitespace as a piece prefix; reject any other."""
    fields = _parse_fields(content)
    trainer, normaliser = (
        _parse_singular_fields(b"".join(fields[number]))
        for number in (_TRAINER, _NORMALISER)
    )
    pieces = [
        Piece(
            piece[_TEXT].decode().replace(SPACE_SYMBOL, " "),
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            PieceKind(piece.get(_KIND, PieceKind.NORMAL)),
        )
        for piece in map(_parse_singular_fields, fields[_PIECES])
    ]
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
    uses_space_prefix = normaliser.get(_ESCAPE_BLANKS, True) and not trainer.get(
        _BLANK_AS_SUFFIX
    )
    if not pieces or algorithm not in (_UNIGRAM, _BPE) or not uses_space_prefix:
        raise ValueError(
            "only unigram and BPE models with blanks as prefixes are supported"
        )
    if algorithm == _BPE and any(piece.kind == PieceKind.UNUSED for piece in pieces):
        raise ValueError("BPE models with a restricted vocabulary are not supported")
    return Model(
        pieces,
        merges_pairs=algorithm == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        ),
        rewrite_rules=normaliser.get(_REWRITE_RULES, b""),
        leading_blank=bool(normaliser.get(_LEADING_BLANK, True)),
        squeeze_blanks=bool(normaliser.get(_SQUEEZE_BLANKS, True)),
    )


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _parse_fields(message).items()}


def _parse_fields(message: bytes) -> dict[int, list]:
    fields = defaultdict(list)
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[number].append(_read_varint(stream))
        elif wire_type in (1, 2, 5):
            fields[number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
        else:
            raise ValueError("not a SentencePiece model")
    return fields


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := int.from_bytes(stream.read(1))) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift
