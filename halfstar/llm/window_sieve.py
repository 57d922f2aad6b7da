"""Hash-based prefilter that lets the exact search skip test items that cannot match a shard.

Probe cost scales with the shard length, regardless of the number of items. Hash collisions can cause
false positives, but there are no false negatives.
"""

from collections.abc import Iterator

import numpy as np

from halfstar.llm.buffers import lengths_to_offsets, concat_ranges
from halfstar.llm.words import GOLDEN_GAMMA
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SLOTS_PER_WINDOW = 8


def _hash_windows(
    word_hashes: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all sliding windows of that many words."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = (hashes[:-1] + word_hashes[width - 1 :]) * GOLDEN_GAMMA
        if width in widths:
            yield width, hashes


class WindowHashFilter:
    """Sorted hash index of the items' n-grams of ``window`` words. A shorter item is indexed as a single n-gram."""

    def __init__(self, word_hashes: np.ndarray, counts: np.ndarray, window: int):
        item_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        window_sizes = np.minimum(counts, window)[item_ids]
        remaining_words = lengths_to_offsets(counts)[1:][item_ids] - np.arange(
            len(item_ids)
        )
        self._widths = set(np.minimum(counts[counts > 0], window).tolist())
        window_hashes = np.zeros(len(item_ids), np.uint64)
        for width, hashes in _hash_windows(word_hashes, self._widths):
            np.copyto(
                window_hashes[: len(hashes)],
                hashes,
                where=window_sizes[: len(hashes)] == width,
            )
        starts = np.flatnonzero(remaining_words >= window_sizes)
        starts = starts[np.argsort(window_hashes[starts])]
        self._hashes = window_hashes[starts]
        self._items = item_ids[starts]

        # A bitmap indexed by the leading hash bits lets most probes skip the binary search.
        bits = (_SLOTS_PER_WINDOW * len(starts) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(2**bits, bool)
        self._taken[self._slots(self._hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def candidates(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of items that may have a matching window in ``word_hashes``."""
        matches = [np.zeros(0, np.int32)]
        for _, hashes in _hash_windows(word_hashes, self._widths):
            probes = np.unique(hashes[self._taken[self._slots(hashes)]])
            low, high = (
                np.searchsorted(self._hashes, probes, side)
                for side in ("left", "right")
            )
            matches.append(self._items[concat_ranges(low, high - low)])
        return np.unique(np.concatenate(matches))
