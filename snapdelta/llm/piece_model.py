"""Parse a SentencePiece model file into its pieces, scores and tokenization settings."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Enum values for model types and piece types in the model file.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

SPACE_MARK = "▁"


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_num, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_num, value


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. `pieces`, `scores` and `types` are indexed by token id; `content` is the raw file."""

    content: bytes
    algorithm: int
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    adds_leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model. Raise ValueError for word or character models and user-defined or unused pieces."""
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_num, value in _iter_protobuf_fields(content)
            if field_num == 1
        ]
        fields = dict(_iter_protobuf_fields(content))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(fields.get(field_num, b"")))
            for field_num in (2, 3)
        )
        model = cls(
            content,
            algorithm=trainer_spec.get(3, UNIGRAM),
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            types=tuple(entry.get(3, NORMAL) for entry in entries),
            adds_leading_space=bool(normalizer_spec.get(3, True)),
        )
        if model.algorithm not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
            model.types
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        return model

    @property
    def unknown_id(self) -> int:
        return self.types.index(UNKNOWN)

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a mapping from piece to token id for the given piece type."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.types[token_id] == piece_type
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        decoders = {
            NORMAL: lambda piece: piece.replace(SPACE_MARK, " ").encode(),
            UNKNOWN: lambda piece: " ⁇ ".encode(),
            CONTROL: lambda piece: b"",
            BYTE: lambda piece: bytes([int(piece[1:-1], 16)]),
        }
        return [
            decoders[piece_type](piece)
            for piece, piece_type in zip(self.pieces, self.types)
        ]
