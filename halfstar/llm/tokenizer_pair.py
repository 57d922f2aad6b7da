"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B) within a task.

Neither tokenizer produces tokens that span a word and the space after it. Texts are therefore split at those
boundaries into *segments*, which can be deduplicated, then encoded and aligned independently.
"""

import json
import sys
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.buffers import to_binary_array, as_lists, byte_view
from halfstar.llm.piece_model import (
    BYTE,
    ID_LIST_TYPE,
    SPACE_MARKER,
    NORMAL,
    USER_DEFINED,
    PieceModel,
)
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNMAPPED_ID = -1

# Bytes that byte-level vocabularies map to their own code point. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SEGMENTS_PER_LINE = 64
_REMEMBERED_BYTES = 48 * 2**20


def _load_byte_level_tokenizer(path: str) -> tuple[Tokenizer, list[bytes]]:
    """Return the tokenizer and each token id's bytes. Special tokens are removed, so they encode as plain text."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    uses_standard_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = config["normalizer"] or not all(
        token["special"] for token in config["added_tokens"]
    )
    if (
        not uses_standard_regex
        or alters_text
        or model.get("dropout")
        or not char_to_byte.keys() <= set(model["vocab"])
    ):
        raise ValueError(
            f"{path} is not a lossless byte-level BPE tokenizer with the standard word pattern"
        )
    token_bytes = [b""] * (max(model["vocab"].values()) + 1)
    for token, token_id in model["vocab"].items():
        if char_to_byte.keys() >= set(token):
            token_bytes[token_id] = bytes(map(char_to_byte.get, token))
    stripped_config = config | {"added_tokens": [], "truncation": None, "padding": None}
    return Tokenizer.from_str(json.dumps(stripped_config)), token_bytes


def load_tokenizers(byte_level_path: str, piece_path: str) -> SimpleNamespace:
    """Load both tokenizers for broadcasting, with each token id's bytes and the A-to-B id mapping ``twins``.

    An A id maps to the B id with the same bytes, preferring a piece over a fallback byte, or else to ``UNMAPPED_ID``.
    """
    tokenizer, a_bytes = _load_byte_level_tokenizer(byte_level_path)
    model = PieceModel.read(piece_path)
    if not model.splits_at_spaces():
        raise ValueError(f"{piece_path} normalises text or has pieces that span words")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if kind == BYTE
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for piece, kind in zip(model.pieces, model.kinds)
    ]
    bytes_to_b_id = {
        b_bytes[token_id]: token_id
        for kind in (BYTE, NORMAL, USER_DEFINED)
        for token_id in model.ids(kind).values()
    }
    whitespace_last_bytes = [
        char.encode()[-1]
        for char in filter(str.isspace, map(chr, range(sys.maxunicode)))
    ]
    return SimpleNamespace(
        a=tokenizer,
        b=SentencePieceProcessor(model_proto=model.serialized),
        a_bytes=pa.array(a_bytes, pa.large_binary()),
        b_bytes=pa.array(b_bytes, pa.large_binary()),
        twins=np.array(
            [bytes_to_b_id.get(token, UNMAPPED_ID) for token in a_bytes], np.int32
        ),
        ends_word=~np.isin(np.arange(256), whitespace_last_bytes),
    )


def split_segments(
    tokenizers: SimpleNamespace, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and return its segments, with per-text offsets. Null and empty texts have none."""
    texts = texts.cast(pa.binary())
    data, bounds = byte_view(
        pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b""
        )
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & tokenizers.ends_word[data[:-1]]
    is_start[bounds[1:] - 1] = False
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, bounds)


class AlignmentGroups(NamedTuple):
    """Token ids for a batch of segments, split into groups wherever an A and a B token end at the same byte."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    # Per-group offsets into the id arrays, followed by per-segment offsets into the groups.
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    offsets: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the last A id and the last B id of each group."""
        return self.a_ids[self.a_offsets[1:] - 1], self.b_ids[self.b_offsets[1:] - 1]

    def written_out(self) -> pa.Array:
        """Serialise each segment's groups as a string, such as ``1,2|3;4|5,6``."""
        sides = ((self.a_ids, self.a_offsets), (self.b_ids, self.b_offsets))
        joined_ids = [
            pc.binary_join(as_lists(pa.array(ids).cast(pa.string()), offsets), ",")
            for ids, offsets in sides
        ]
        return pc.binary_join(
            as_lists(pc.binary_join_element_wise(*joined_ids, "|"), self.offsets), ";"
        )


def _get_ids_and_end_offsets(
    encoded_lines: list[list[int]], token_bytes: pa.Array, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids = pa.array(encoded_lines, ID_LIST_TYPE).values
    decoded, ends = byte_view(token_bytes.take(ids))
    if not np.array_equal(decoded, text):
        raise ValueError("a tokenizer that was declared lossless changed a text")
    return ids.to_numpy(), ends


def align_segments(tokenizers: SimpleNamespace, segments: pa.Array) -> AlignmentGroups:
    """Encode the segments with both tokenizers, batching many per call, and align the tokens."""
    data, bounds = byte_view(segments)
    is_line_boundary = np.arange(len(bounds)) % _SEGMENTS_PER_LINE == 0
    is_line_boundary[1:] |= ~tokenizers.ends_word[data[bounds[1:] - 1]]
    is_line_boundary[-1] = True
    lines = (
        to_binary_array(data, bounds[is_line_boundary])
        .cast(pa.large_string())
        .to_pylist()
    )
    a_encoded = [
        tokenizers.a.encode(line, add_special_tokens=False).ids for line in lines
    ]
    a_ids, a_ends = _get_ids_and_end_offsets(a_encoded, tokenizers.a_bytes, data)
    b_ids, b_ends = _get_ids_and_end_offsets(
        [tokenizers.b.encode(line[1:]) for line in lines], tokenizers.b_bytes, data
    )
    shared_ends, a_offsets, b_offsets = np.intersect1d(
        a_ends, b_ends, assume_unique=True, return_indices=True
    )
    return AlignmentGroups(
        a_ids, b_ids, a_offsets, b_offsets, np.searchsorted(shared_ends, bounds)
    )


class SegmentCache:
    """Compute one row per segment and cache the rows up to a fixed size limit, without eviction."""

    def __init__(
        self,
        tokenizers: SimpleNamespace,
        build_rows: Callable[[AlignmentGroups], pa.RecordBatch],
    ):
        self._describe = lambda segments: build_rows(
            align_segments(tokenizers, segments)
        ).append_column("segment", segments)
        self._known = self._describe(pa.array([], pa.large_binary()))

    def look_up(self, segments: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return one row per distinct segment, and the row index of each input segment."""
        dict_encoded = segments.dictionary_encode()
        row_indices = (
            pc.index_in(dict_encoded.dictionary, self._known["segment"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._known) + np.arange(len(misses))
        updated_cache = pa.concat_batches(
            [self._known, self._describe(dict_encoded.dictionary.take(misses))]
        )
        if updated_cache.nbytes <= _REMEMBERED_BYTES:
            self._known = updated_cache
        return (
            updated_cache.drop_columns("segment").take(row_indices),
            dict_encoded.indices.to_numpy(),
        )
