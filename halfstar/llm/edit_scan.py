"""Find string pairs at edit distance 1 using dynamic programming over a sorted list.

Each query scans the list, filling one row of the edit distance matrix per character. The next string reuses
the rows of the prefix it shares with the previous one, and a row whose minimum exceeds 1 prunes all
strings with that prefix. Only the three cells around the diagonal can be below 2, so only that band
is stored. The scan is vectorized across all queries in a batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.buffers import byte_view, changes, lengths_to_offsets, concat_ranges
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Terminates every string and sorts before every character, so that no string is a prefix of another.
_END_SENTINEL = -1


class SortedLists:
    """Concatenated lists of distinct strings in code point order. ``is_list_start`` marks each list's first string."""

    def __init__(self, strings: pa.Array, is_list_start: np.ndarray):
        self.lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.lengths + 1)
        self._letters = np.full(self._offsets[-1] + 2, _END_SENTINEL, np.int32)
        code_points = byte_view(strings)[0].tobytes().decode().encode("utf-32-le")
        self._letters[concat_ranges(self._offsets[:-1], self.lengths)] = np.frombuffer(
            code_points, "<i4"
        )

        list_offsets = np.append(np.flatnonzero(is_list_start), len(strings))
        list_ids = np.cumsum(is_list_start)
        self._first = list_offsets[list_ids - 1]
        self._stop = list_offsets[list_ids]
        string_ids = np.repeat(np.arange(len(strings)), self.lengths + 1)
        depths = concat_ranges(0, self.lengths + 1)
        self._shared = self._common_prefixes(string_ids, depths, is_list_start)
        self._skip = self._range_ends(string_ids, depths)

    def _common_prefixes(
        self, string_ids: np.ndarray, depths: np.ndarray, is_list_start: np.ndarray
    ) -> np.ndarray:
        """Return each string's longest common prefix (LCP) length with its predecessor in the list, plus a trailing 0."""
        prev_chars = self._letters[
            self._offsets[np.maximum(string_ids - 1, 0)] + depths
        ]
        mismatches = np.flatnonzero(
            (prev_chars != self._letters[: len(string_ids)]) | is_list_start[string_ids]
        )
        return np.append(depths[mismatches[changes(string_ids[mismatches])]], 0)

    def _range_ends(self, string_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """For each character that ends a new prefix, return the index of the next string without that prefix."""
        # Ranges at the same depth do not overlap, so the n-th start pairs with the n-th end.
        starts, ends = (
            np.flatnonzero(depths >= self._shared[string_ids + shift])
            for shift in (0, 1)
        )
        starts, ends = (
            positions[np.argsort(depths[positions], kind="stable")]
            for positions in (starts, ends)
        )
        skip_table = np.zeros(len(string_ids), np.int64)
        skip_table[starts] = string_ids[ends] + 1
        return skip_table

    def extends(self, string_ids: np.ndarray, prefix_ids: np.ndarray) -> np.ndarray:
        """Check whether each string has the paired string, a non-empty one from the same list, as a proper prefix."""
        return (string_ids > prefix_ids) & (
            string_ids
            < self._skip[self._offsets[prefix_ids] + self.lengths[prefix_ids] - 1]
        )

    def near_pairs(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, string) index arrays for same-list pairs at edit distance exactly 1, as they are found.

        Each query is a string index. The other strings in its list must be the same length or one character longer.
        """
        query = queries[self._stop[queries] - self._first[queries] > 1]
        matrix_offsets = lengths_to_offsets(self.lengths[query] + 3)
        lower, diagonal, upper = (
            np.full(matrix_offsets[-1], distance, np.uint8) for distance in (2, 0, 1)
        )
        matrix_start = matrix_offsets[:-1]
        candidate = self._first[query]
        depth = np.zeros(len(query), np.int64)
        while len(query):
            candidate_pos = self._offsets[candidate] + depth
            query_pos = self._offsets[query] + depth
            row = matrix_start + depth
            char = self._letters[candidate_pos]
            prev_diagonal = diagonal[row]
            prev_upper = upper[row]
            left = np.minimum(
                lower[row] + (self._letters[query_pos - 1] != char), prev_diagonal + 1
            )
            middle = np.minimum(
                prev_diagonal + (self._letters[query_pos] != char),
                np.minimum(left, prev_upper) + 1,
            )
            right = np.minimum(
                prev_upper + (self._letters[query_pos + 1] != char), middle + 1
            )
            row += 1
            lower[row], diagonal[row], upper[row] = left, middle, right

            finished = np.flatnonzero(char == _END_SENTINEL)
            distances = np.where(
                depth[finished] == self.lengths[query[finished]],
                middle[finished],
                left[finished],
            )
            if len(matches := finished[distances == 1]):
                yield query[matches], candidate[matches]

            should_advance = (char == _END_SENTINEL) | (
                np.minimum(np.minimum(left, middle), right) > 1
            )
            candidate = np.where(should_advance, self._skip[candidate_pos], candidate)
            depth = np.where(should_advance, self._shared[candidate], depth + 1)
            if not (active := candidate < self._stop[query]).all():
                query = query[active]
                matrix_start = matrix_start[active]
                candidate = candidate[active]
                depth = depth[active]
