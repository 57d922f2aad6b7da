"""Pivot genre biases to wide format, one column per genre. For display only: the model never pivots."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from halfstar.functions.genres import NULL_GENRE_KEY, key_to_genre


def collect_genre_vocabulary(
    df: DataFrame, genres_col: Column | str = "rated_genres"
) -> list[str]:
    """Collect the sorted distinct genre keys in an array column. A wide table's plan needs its columns up front."""
    return sorted(df.select(explode(genres_col)).distinct().toArrow()[0].to_pylist())


def column_names(genres: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each genre to a lower-case ASCII column name, adding a numeric suffix on collisions."""
    used, names = set(reserved), {}
    for genre in sorted(genres, key=lambda genre: (genre != genre.strip(), genre)):
        normalized = (
            unicodedata.normalize("NFKD", genre)
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        base_name = (
            "no_genre"
            if genre == NULL_GENRE_KEY
            else "_".join(re.findall("[a-z0-9]+", normalized)) or "unnamed"
        )
        name, suffix = base_name, 1
        while name in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name)
        names[genre] = name
    return names


def _genre_array_literal(genres: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f"X'{genre.encode().hex()}'" for genre in genres)})"
    ).cast("array<string>")


def expand_genre_columns(
    df: DataFrame,
    keys: Sequence[str],
    genres: Sequence[str],
    value_fn: Callable[[Column], Column],
) -> DataFrame:
    """Select the ``keys`` columns followed by one column per genre, computed by ``value_fn``.

    The values are computed as one array, since an expression per genre would be too long for the JVM to compile.
    """
    names = column_names(genres, keys)
    with_values = df.select(
        *keys, transform(_genre_array_literal(genres), value_fn).alias("_cells")
    )
    return with_values.selectExpr(
        *keys, *(f"_cells[{i}] AS `{names[genre]}`" for i, genre in enumerate(genres))
    )


def pivot_by_genre(df: DataFrame, genres: Sequence[str], value_col: str) -> DataFrame:
    """Pivot from one row per ``genre`` to one column per genre, grouping by all remaining columns."""
    keys = [name for name in df.columns if name not in ("genre", value_col)]
    cells = df.groupBy(
        *keys, coalesce("genre", lit(NULL_GENRE_KEY)).alias("genre")
    ).agg(F.max(value_col).alias(value_col))
    value_maps = cells.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("genre", value_col))).alias("_values")
    )
    return expand_genre_columns(
        value_maps, keys, genres, lambda genre: try_element_at("_values", genre)
    )


def unpivot_by_genre(
    wide_df: DataFrame, keys: Sequence[str], genres: Sequence[str], value_col: str
) -> DataFrame:
    """Invert ``expand_genre_columns``: one row per non-null cell, or one row with nulls if all cells are null."""
    names = column_names(genres, keys)
    values = expr(f"array({', '.join(f'`{names[genre]}`' for genre in genres)})").cast(
        "array<double>"
    )
    cells = zip_with(
        _genre_array_literal(genres),
        values,
        lambda key, cell: struct(key.alias("key"), cell.alias("value")),
    )
    exploded = wide_df.select(
        *keys,
        explode_outer(F.filter(cells, lambda cell: cell["value"].isNotNull())).alias(
            "_cell"
        ),
    )
    return exploded.select(
        *keys,
        key_to_genre("_cell.key").alias("genre"),
        col("_cell.value").alias(value_col),
    )
