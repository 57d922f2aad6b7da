"""Vectorised word tokenisation of a text column. Only ASCII A-Z are lower-cased."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.buffers import (
    to_binary_array,
    byte_view,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    sum_per_run,
)
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Word separator sets: whitespace only, or all non-alphanumeric ASCII bytes.
WHITESPACE_BYTES = string.whitespace.encode()
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` has word indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    def __init__(self, texts: pa.Array, separators: bytes):
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        data, text_offsets = byte_view(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        self._data = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self._data != ord(" "), prepend=False))
        self.offsets = np.searchsorted(self._edges, text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        words_and_gaps = to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def byte_ranges(self) -> np.ndarray:
        """Return the start and end byte offsets of all words in the concatenated texts."""
        return self._edges.reshape(-1, 2).T - np.repeat(
            np.arange(len(self.counts)), self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        starts = self._edges[::2]
        lengths = self._edges[1::2] - starts
        blocks = sliding_uint64(self._data)
        hashes = (
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += sum_per_run(
            mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(tail_counts),
        )
        return mix64(hashes)

    def stem_hashes(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words at least ``prefix_bytes`` long. The maximum prefix is 8."""
        word_indices = np.flatnonzero(
            self._edges[1::2] - self._edges[::2] >= prefix_bytes
        )
        stems = (
            sliding_uint64(self._data)[self._edges[2 * word_indices]]
            & _LOW_BYTE_MASKS[prefix_bytes]
        )
        return word_indices, mix64(mix64(stems))
