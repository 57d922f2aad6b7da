"""Helpers for converting Arrow list columns to NumPy arrays inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.genres import NULL_GENRE_KEY
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ListColumn = pa.ListArray | pa.ChunkedArray


def flatten_lists(lists: ListColumn) -> tuple[np.ndarray, pa.Array | pa.ChunkedArray]:
    """Flatten a list column, returning each element's parent row index and its value."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode an array, including nulls, and return the indices and the dictionary."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def explode_genre_keys(
    genre_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Explode '|'-separated genre lists into row indices, genre indices and a dictionary of genre keys."""
    list_indices, distinct_lists = dictionary_encode(genre_lists)
    keys = pc.split_pattern(distinct_lists, "|").fill_null([NULL_GENRE_KEY])
    key_indices, distinct_keys = dictionary_encode(keys.flatten())
    row_indices, genre_indices = flatten_lists(
        pa.ListArray.from_arrays(keys.offsets, key_indices).take(list_indices)
    )
    return row_indices, genre_indices.to_numpy(), distinct_keys


def to_matrix(lists: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
