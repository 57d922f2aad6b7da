"""Suffix array construction over one shard's words, and vectorised binary search for many patterns at once."""

import numpy as np

from halfstar.llm.buffers import changes
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted suffix order. Symbols must be non-negative and end in a unique sentinel.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    depth = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= bits
        keys[: size - shift] |= symbols[shift:]

    order = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_group_start = changes(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = ranks[order[tied]] * size + ranks[order[tied] + depth]
        depth *= 2
    return order


def compute_match_lengths(text: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Return the length of the longest match in the pattern at each text position. Negative symbols never match.

    In the combined suffix order, the best match is the nearest pattern suffix on either side. The longest common
    prefix is computed from the ranks of 1, 2, 4, ... symbols, so long or periodic matches need few passes.
    """
    symbols = np.concatenate([text, [-1], pattern, [-1]])
    size = len(symbols)
    levels = [
        np.unique(
            np.where(symbols < 0, ~np.arange(size), symbols), return_inverse=True
        )[1].astype(np.int32)
    ]
    while levels[-1].max() < size - 1:
        pairs = levels[-1].astype(np.int64) * size + np.roll(
            levels[-1], -(2 ** (len(levels) - 1))
        )
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    ranks = levels.pop()
    positions = np.arange(len(text))
    pattern_suffixes = len(text) + np.argsort(ranks[len(text) :])
    insertion_points = np.searchsorted(ranks[pattern_suffixes], ranks[positions])
    candidates = pattern_suffixes.take(
        [insertion_points - 1, insertion_points], mode="clip"
    )
    lengths = np.zeros(candidates.shape, np.int64)
    while levels:
        level = levels.pop()
        lengths += (
            level[positions + lengths] == level[candidates + lengths]
        ) * 2 ** len(levels)
    return lengths.max(axis=0)


class SuffixSearch:
    """Search a text for every suffix of a pattern, one symbol per step, using the text's suffix array ``order``.

    ``starts`` holds the pattern suffixes that have matched ``depth`` symbols so far, and their occurrences are
    ``order[low:high]``. The text and the pattern must each end in a sentinel that does not occur in the other.
    """

    def __init__(self, text: np.ndarray, order: np.ndarray, pattern: np.ndarray):
        self._text = text
        self.order = order
        self._pattern = pattern
        self.depth = 0
        self.starts = np.arange(len(pattern))
        self.low = np.zeros(len(pattern), np.int64)
        self.high = np.full(len(pattern), len(text))

    def deepen(self) -> bool:
        """Match one more symbol, drop the suffixes that no longer match, and return whether any remain."""
        targets = self._pattern[self.starts + self.depth]
        low = self._first_at_least(targets, self.low)
        high = self._first_at_least(targets + 1, low)
        found = low < high
        self.starts, self.low, self.high, self.depth = (
            self.starts[found],
            low[found],
            high[found],
            self.depth + 1,
        )
        return bool(found.any())

    def _first_at_least(self, targets: np.ndarray, low: np.ndarray) -> np.ndarray:
        low, high = low.copy(), self.high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = self._text[self.order[middle] + self.depth] < targets[pending]
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low
