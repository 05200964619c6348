"""A SentencePiece model file, rebuilt as a tokenizer of the `tokenizers` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TYPE_CHECKING, NamedTuple, Self

if TYPE_CHECKING:
    from tokenizers import Tokenizer
    from tokenizers.models import Model
    from tokenizers.normalizers import Normalizer

SPACE_MARKER = "▁"

# Enum values of the piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int

    def spelling(self) -> bytes:
        """Return the bytes that this piece decodes to."""
        if self.kind == BYTE:
            return bytes([int(self.text.strip("<>"), 16)])
        return (
            b""
            if self.kind in (UNKNOWN, CONTROL)
            else self.text.replace(SPACE_MARKER, " ").encode()
        )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. A piece's id is its index."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse the protobuf message. Raise `ValueError` if a setting cannot be converted exactly."""
        fields = list(_fields(content))
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        model = cls(
            pieces=tuple(
                _parse_piece(value)
                for field_number, value in fields
                if field_number == 1
            ),
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
        )
        unsupported = {
            "no unknown piece": not model.ids_of(UNKNOWN),
            "an algorithm other than unigram or BPE": model.algorithm
            not in (UNIGRAM, BPE),
            "the space marker at the end of words": trainer_spec.get(24, False),
            "unmarked spaces": not normaliser_spec.get(5, True),
            "rules for denormalising": denormaliser_spec.get(2),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"unsupported SentencePiece model: {', '.join(reasons)}")
        return model

    def ids_of(self, *kinds: int) -> dict[str, int]:
        return {
            piece.text: i for i, piece in enumerate(self.pieces) if piece.kind in kinds
        }

    def splits_at_spaces(self) -> bool:
        """Return whether the text on each side of a single space can be encoded independently."""
        has_multiword_piece = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        may_add_spaces = bool(self.character_map) and not self.squeezes_spaces
        return self.adds_prefix and not has_multiword_piece and not may_add_spaces

    def joined_pairs(self) -> set[tuple[str, str]]:
        """Return all character bigrams that occur within a piece."""
        vocab = self.ids_of(NORMAL, USER_DEFINED, UNUSED)
        return {pair for text in vocab for pair in pairwise(text)}

    def tokenizer(self) -> "Tokenizer":
        """Build a tokenizer with the same ids. Control pieces such as "<s>" encode as plain text."""
        from tokenizers import Tokenizer, decoders

        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normaliser()
        metaspace = decoders.Metaspace(SPACE_MARKER, prepend_scheme="never")
        steps = [decoders.ByteFallback(), decoders.Fuse(), metaspace]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", int(self.adds_prefix))]
        )
        return tokenizer

    def _normaliser(self) -> "Normalizer":
        from tokenizers import Regex, normalizers

        # The built-in Metaspace step is avoided: it adds no marker if the text starts with a space.
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unigram(self) -> "Model":
        """Build a Unigram model, which picks the most probable segmentation by piece score."""
        from tokenizers import models

        min_score = min(piece.score for piece in self.pieces if piece.kind == NORMAL)

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (NORMAL, USER_DEFINED):
                return piece.text, piece.score
            if piece.kind == BYTE:
                # A literal "<0x41>" must always score higher as plain text than as the byte piece.
                return piece.text, len(piece.text) * min_score - 1
            # Normalised text contains no spaces, so these padded entries never match.
            return f" {piece.text} ", min_score

        (unk_id,) = self.ids_of(UNKNOWN).values()
        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), unk_id, self.byte_fallback
        )

    def _bpe(self) -> "Model":
        """Build a BPE model from all merges of two pieces into a third, ranked by its score.

        SentencePiece breaks ties, such as in runs of spaces, by merging leftmost first. Ranking the
        longer left part first has the same effect.
        """
        from tokenizers import models

        if self.ids_of(USER_DEFINED, UNUSED):
            raise ValueError(
                "unsupported SentencePiece model: BPE with reserved or unused pieces"
            )
        normal_vocab = self.ids_of(NORMAL)
        ranked_merges = sorted(
            (-self.pieces[i].score, -split_at, text[:split_at], text[split_at:])
            for text, i in normal_vocab.items()
            for split_at in range(1, len(text))
            if text[:split_at] in normal_vocab and text[split_at:] in normal_vocab
        )
        (unk_token,) = self.ids_of(UNKNOWN)
        return models.BPE(
            self.ids_of(NORMAL, UNKNOWN, CONTROL, BYTE),
            [merge[2:] for merge in ranked_merges],
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields.get(1, b"").decode(), score, fields.get(3, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: varints as ints, others as bytes."""
    offset = 0

    def read_bytes(size: int) -> bytes:
        nonlocal offset
        offset += size
        if offset > len(message):
            raise ValueError("not a SentencePiece model: the message is cut off")
        return message[offset - size : offset]

    def read_varint() -> int:
        value = shift = 0
        while (byte := read_bytes(1)[0]) & 0x80:
            value |= (byte & 0x7F) << shift
            shift += 7
        return value | byte << shift

    while offset < len(message):
        match divmod(read_varint(), 8):
            case field_number, 0:
                yield field_number, read_varint()
            case field_number, 1:
                yield field_number, read_bytes(8)
            case field_number, 2:
                yield field_number, read_bytes(read_varint())
            case field_number, 5:
                yield field_number, read_bytes(4)
            case _:
                raise ValueError("not a SentencePiece model: unknown wire type")
