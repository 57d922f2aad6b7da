"""Per-user rating lists stored as flat arrays, with lossless compression to reduce shuffle size."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PACKED_LISTS_TYPE = pa.struct(
    dict.fromkeys(["lengths", "gaps", "codes", "values"], pa.list_(pa.binary()))
)


def _compress_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split values into byte planes and compress each separately, since their distributions differ widely."""
    codec = pa.Codec("zstd")
    size_header = len(values).to_bytes(4)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return [size_header + codec.compress(plane, asbytes=True) for plane in planes]


def _decompress_byte_planes(planes: list[bytes], dtype_kind: str) -> np.ndarray:
    codec = pa.Codec("zstd")
    decompressed = [
        np.frombuffer(codec.decompress(plane[4:], int.from_bytes(plane[:4])), np.uint8)
        for plane in planes
    ]
    return np.column_stack(decompressed).view(f"{dtype_kind}{len(planes)}").ravel()


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def concat_ranges(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[end - length, end)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


class RatingLists(NamedTuple):
    """Ragged rating lists: ``lengths`` per list, plus the concatenated ``movie`` indices and their ``value``."""

    lengths: np.ndarray
    movie: np.ndarray
    value: np.ndarray

    @classmethod
    def unpacked(cls, column: pa.ChunkedArray) -> "RatingLists":
        """Decode and concatenate all lists in a non-empty column of ``packed`` values."""

        def decode(
            lengths: list[bytes],
            gaps: list[bytes],
            codes: list[bytes],
            values: list[bytes],
        ) -> tuple:
            movie = np.cumsum(_decompress_byte_planes(gaps, "i"), dtype=np.int32)
            return (
                _decompress_byte_planes(lengths, "u").astype(np.int64),
                movie,
                _decompress_byte_planes(values, "f")[
                    _decompress_byte_planes(codes, "u")
                ],
            )

        return cls(
            *map(np.concatenate, zip(*(decode(**packed.as_py()) for packed in column)))
        )

    def packed(self) -> dict[str, list[bytes]]:
        """Encode the lists as a ``PACKED_LISTS_TYPE`` value. Lists sorted by movie compress best."""
        encoded = pa.array(self.value).dictionary_encode()
        return {
            "lengths": _compress_byte_planes(_downcast_counts(self.lengths)),
            "gaps": _compress_byte_planes(
                np.diff(self.movie, prepend=0).astype(np.int32)
            ),
            "codes": _compress_byte_planes(
                _downcast_counts(encoded.indices.to_numpy())
            ),
            "values": _compress_byte_planes(encoded.dictionary.to_numpy()),
        }

    def by_movie(self, user_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one user's list as dense arrays indexed by movie: a mask of rated movies and their values."""
        num_movies = self.movie.max() + 1
        end = self.lengths[: user_idx + 1].sum()
        is_rated = np.zeros(num_movies, bool)
        values = np.zeros(num_movies)
        user_slice = slice(end - self.lengths[user_idx], end)
        is_rated[self.movie[user_slice]], values[self.movie[user_slice]] = (
            True,
            self.value[user_slice],
        )
        return is_rated, values
