"""Word shingling and min-max hash signatures for shingle sets.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum under each permutation. Each collides between two sets with probability equal to their
Jaccard similarity, so a signature needs half the hash evaluations of plain MinHash. The two are
negatively correlated, which lowers the variance; an LSH band therefore holds only one of each pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.buffers import distinct_per_run, lengths_to_offsets, concat_ranges
from halfstar.llm.words import GOLDEN_GAMMA, WHITESPACE_BYTES, TokenizedTexts, mix64
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def _generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * GOLDEN_GAMMA
        )
        | 1
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and the per-text offsets.

    A text shorter than ``width`` words has one shingle, and a text with no words has none.
    """
    words = TokenizedTexts(texts, WHITESPACE_BYTES)
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    window_hashes = sum(
        padded_hashes[shift : padded_offsets[-1] + shift] * factor
        for shift, factor in enumerate(_generate_odd_multipliers(width, 1))
    )

    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return distinct_per_run(
        mix64(window_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``bands`` bands of ``rows`` values each. Half the bands hold minima, half maxima."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose enough bands that a pair at exactly ``similarity`` is missed with probability at most ``miss_rate``.

        Bands are as long as possible while each still collides for about a third of such pairs.
        """
        similarity = min(similarity, 0.9)
        rows = max(1, round(math.log(1 / 3, similarity)))
        return cls(2 * math.ceil(math.log(miss_rate, 1 - similarity**rows) / 2), rows)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minima under all permutations, followed by its maxima. Empty sets get all zeros."""
        multipliers = _generate_odd_multipliers(self.bands * self.rows // 2, 2).astype(
            np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_max = np.zeros((len(offsets) - 1, 2, len(multipliers)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_max[non_empty, 0, i] = np.minimum.reduceat(permuted, starts)
            min_max[non_empty, 1, i] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(len(min_max), self.bands * self.rows)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per signature and band, derived from the band's index and values."""
        weighted = signatures * _generate_odd_multipliers(self.bands * self.rows, 3)
        return weighted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
