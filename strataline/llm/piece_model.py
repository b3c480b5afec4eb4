"""Parse the pieces, scores and normaliser settings from a SentencePiece model file."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, respectively.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while content[offset] & 0x80:
        value = value | (content[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | content[offset] << shift, offset + 1


def _fields(content: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(content, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = content[offset : offset + value], offset + value
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, plus the normalisation settings."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_map: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model, rejecting unsupported features that would change the ids or decoded text."""
        fields = list(_fields(content))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        is_bpe = trainer.get(_MODEL_KIND) == BPE
        charsmap = normaliser.get(_CHARACTER_MAP, b"")
        feature_checks = {
            "word or character models": trainer.get(_MODEL_KIND, UNIGRAM)
            not in (UNIGRAM, BPE),
            "unused pieces": UNUSED in kinds,
            "user-defined pieces in a unigram model": USER_DEFINED in kinds
            and not is_bpe,
            "character maps that are cut off": charsmap
            and len(charsmap) <= 4 + int.from_bytes(charsmap[:4], "little"),
            "character maps for decoding": denormaliser.get(_CHARACTER_MAP),
            "unescaped or trailing space marks": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
        }
        if unsupported := [
            feature for feature, is_used in feature_checks.items() if is_used
        ]:
            raise ValueError(f"Not supported: {', '.join(unsupported)}")
        return cls(
            texts=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            is_bpe=is_bpe,
            adds_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
            character_map=charsmap,
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            text: piece_id
            for piece_id, text in enumerate(self.texts)
            if self.kinds[piece_id] == kind
        }

    @property
    def user_pattern(self) -> str:
        """A regex matching the longest user-defined piece at a given position, or empty if the model has none."""
        return "|".join(
            map(re.escape, sorted(self.ids_of(USER_DEFINED), key=len, reverse=True))
        )

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        text = self.texts[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(text.strip("<>"), 16)])
        return (
            {UNKNOWN: " ⁇ ", CONTROL: ""}
            .get(kind, text.replace(SPACE_MARK, " "))
            .encode()
        )
