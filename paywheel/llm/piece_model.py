"""Load the vocabulary from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from sentencepiece import SentencePieceNormalizer

from paywheel.llm.tokenizing import resolve_tokenizer_path

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel(NamedTuple):
    """A unigram or BPE vocabulary. The lists are indexed by piece id.

    ``pieces`` holds the text each id matches, with plain spaces; the text is empty for byte, control and unknown ids.
    ``surfaces`` holds the bytes each id decodes to. If ``dummy_prefix`` is set, a space is prepended before encoding.
    ``byte_ids`` is empty if the model has no byte fallback. ``normalizer`` is set only if the model maps characters or
    collapses whitespace (``squeezes_spaces``); it is the only step delegated to the ``sentencepiece`` library.
    """

    pieces: list[str]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    is_bpe: bool
    dummy_prefix: bool
    squeezes_spaces: bool
    normalizer: SentencePieceNormalizer | None

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "PieceModel":
        """Load the model file ``name`` from ``folder``.

        Raises ``ValueError`` for unsupported models, such as those with user-defined pieces, pieces that span words,
        space markers anywhere but before words, or denormalization rules.
        """
        fields = list(
            _iter_protobuf_fields(resolve_tokenizer_path(name, folder).read_bytes())
        )
        specs = {
            number: dict(fields).get(number, b"")
            for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        }
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(spec)) for spec in specs.values()
        )
        entries = [
            dict(_iter_protobuf_fields(entry))
            for number, entry in fields
            if number == _PIECES
        ]
        texts = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
        kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
        pieces = [text if kind == _NORMAL else "" for text, kind in zip(texts, kinds)]
        unsupported = {
            "is neither unigram nor BPE": trainer.get(_ALGORITHM, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "rewrites decoded text": denormalizer.get(_CHARACTER_MAP),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or normalizer.get(_MARK_SPACES) == 0,
            "has user-defined or unused pieces": set(kinds)
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{name} {' and '.join(reasons)}")

        byte_ids = {
            int(text[1:-1], 16): piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _BYTE
        }
        surfaces = [piece.encode() for piece in pieces]
        surfaces[kinds.index(_UNKNOWN)] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        for byte, piece_id in byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        squeezes_spaces = bool(normalizer.get(_SQUEEZE_SPACES, True))
        needs_normalizer = squeezes_spaces or normalizer.get(_CHARACTER_MAP)
        # sentencepiece rejects an empty spec, so append a setting that is already in effect.
        normalizer_spec = specs[_NORMALIZER] + bytes([_MARK_SPACES << 3, True])
        return cls(
            pieces=pieces,
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            surfaces=surfaces,
            byte_ids=byte_ids,
            unknown_id=kinds.index(_UNKNOWN),
            is_bpe=trainer.get(_ALGORITHM) == _BPE,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=squeezes_spaces,
            normalizer=(
                SentencePieceNormalizer(normalizer_spec=normalizer_spec)
                if needs_normalizer
                else None
            ),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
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
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, end
