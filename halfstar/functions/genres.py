"""Genre list expressions. Genres are not normalised: case, whitespace and empty entries are significant."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    get,
    lit,
    nullif,
    split,
)

# Sentinel for the null genre where nulls are not allowed, such as map keys. The separator is never a genre.
NULL_GENRE_KEY = "|"


def split_genres(genres: Column | str) -> Column:
    """Split a '|'-separated list into an array, keeping duplicates. Return null for null input."""
    return split(genres, r"\|")


def distinct_genres(genres: Column | str) -> Column:
    """Return the distinct entries of a '|'-separated list, or null for null input."""
    return array_distinct(split_genres(genres))


def genre_list(genres: Column | str) -> Column:
    """Join a genre array into a '|'-separated string, which is cheaper to shuffle. Return null for null input."""
    return array_join(genres, "|")


def to_genre_keys(genres: Column | str) -> Column:
    """Convert a genre array to non-null keys. A null array becomes ``[NULL_GENRE_KEY]``."""
    return coalesce(genres, array(lit(NULL_GENRE_KEY)))


def key_to_genre(key: Column | str) -> Column:
    """Convert a key back to its genre, mapping ``NULL_GENRE_KEY`` to null."""
    return nullif(key, lit(NULL_GENRE_KEY))


def get_genre_value(values: Column | str, key: Column) -> Column:
    """Look up a genre's value in an array aligned with the user's ``rated_genres``. Return null if it is absent."""
    return get(values, array_position("rated_genres", key).cast("int") - 1)
