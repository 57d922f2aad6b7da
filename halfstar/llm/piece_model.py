"""Parse SentencePiece model files and split text into pre-tokens that can be encoded independently."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from halfstar.llm.buffers import (
    to_binary_array,
    as_lists,
    byte_view,
    lengths_to_offsets,
)
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

ID_LIST_TYPE = pa.list_(pa.int32())
Encoder = Callable[[list[str]], list[list[int]]]

# The overhead of a tokenizer call is about the cost of encoding one word, so words are batched into lines.
_WORDS_PER_LINE = 64


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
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


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's vocabulary, indexed by token id, and its normaliser settings."""

    serialized: bytes
    algorithm: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Parse a local model file. Unigram and BPE models that mark the start of words are supported."""
        serialized = Path(path).read_bytes()
        try:
            fields = list(_fields(serialized))
            entries = [
                dict(_fields(value))
                for field_number, value in fields
                if field_number == 1
            ]
            trainer, normaliser = (
                dict(_fields(b"".join(v for n, v in fields if n == target)))
                for target in (2, 3)
            )
        except (IndexError, KeyError, TypeError) as error:
            raise ValueError(f"{path} is not a SentencePiece model") from error
        algorithm = trainer.get(3, UNIGRAM)
        marks_word_ends = trainer.get(24, 0)
        escapes_spaces = normaliser.get(5, 1)
        if (
            not entries
            or algorithm not in (UNIGRAM, BPE)
            or marks_word_ends
            or not escapes_spaces
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model with a marker at the start of words"
            )
        return cls(
            serialized,
            algorithm,
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            byte_fallback=bool(trainer.get(35, 0)),
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, 1)),
            squeezes_spaces=bool(normaliser.get(4, 1)),
        )

    def ids(self, *kinds: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece types."""
        return {
            piece: id_
            for id_, (piece, kind) in enumerate(zip(self.pieces, self.kinds))
            if kind in kinds
        }

    def splits_at_spaces(self) -> bool:
        """Return whether encoding pre-tokens separately is guaranteed to match encoding the full text.

        This holds if the normaliser only marks spaces, every byte has a token, and no piece spans
        a word and the space after it.
        """
        vocab = self.ids(NORMAL, USER_DEFINED, UNUSED)
        lossless = (
            self.adds_prefix
            and self.byte_fallback
            and not (self.character_map or self.squeezes_spaces)
        )
        return (
            lossless
            and SPACE_MARKER in vocab
            and not any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab)
        )

    def native_encoder(self) -> Encoder:
        """Return an encoder backed by the sentencepiece library."""
        processor = SentencePieceProcessor(model_proto=self.serialized)
        return lambda texts: processor.encode(texts, num_threads=1) if texts else []

    def widths(self) -> np.ndarray:
        """Return the length in bytes of the text that each token id represents."""
        byte_lengths = [
            len(piece.replace(SPACE_MARKER, " ").encode()) for piece in self.pieces
        ]
        return np.where(np.array(self.kinds) == BYTE, 1, byte_lengths)


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces. Return the words and each text's offset into them.

    The first word gets the model's prefix space, and a single trailing space stays attached to the last word.
    """
    unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    prefixes = pc.if_else(pc.equal(unescaped, ""), "", " ")
    data, text_offsets = byte_view(pc.binary_join_element_wise(prefixes, unescaped, ""))
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets[1:] - 1] = False
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_starts), np.searchsorted(
        word_starts, text_offsets
    )


def encode_pre_tokens(
    words: pa.Array, encoder: Encoder, token_lengths: np.ndarray
) -> pa.Array:
    """Return the token ids of each pre-token. Requires a model for which ``splits_at_spaces`` is true."""
    data, offsets = byte_view(words)
    is_line_end = np.arange(len(offsets)) % _WORDS_PER_LINE == 0
    is_line_end[1:] |= data[offsets[1:] - 1] == ord(" ")
    is_line_end[-1] = True
    lines = [
        line[1:].decode()
        for line in to_binary_array(data, offsets[is_line_end]).to_numpy(
            zero_copy_only=False
        )
    ]
    ids = pa.array(encoder(lines), ID_LIST_TYPE).values
    return as_lists(
        ids,
        np.searchsorted(
            lengths_to_offsets(token_lengths[ids.to_numpy()]), offsets
        ).clip(max=len(ids)),
    )
