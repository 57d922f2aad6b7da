"""Training ratings bucketed by user and pre-joined with movie features, so per-user aggregation needs no shuffle.

Fitting makes several passes over the ratings, and each pass needs both movie and user aggregates. The ratings
are therefore joined with their movies once and stored in tiles: small hash partitions that keep each user's
ratings together. Tasks aggregate locally, one tile at a time, so ratings exploded by genre are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from halfstar.arrow import dictionary_encode, explode_genre_keys
from halfstar.functions.genres import genre_list, split_genres
from halfstar.operators.joins import hot_keys, partitioned_lookup_join
from halfstar.runtime import register_pickle_by_value, estimate_num_tasks
from halfstar.sources.buckets import BucketSpec
from halfstar.sources.scratch import new_scratch_path

register_pickle_by_value(__name__)

# These sizes only affect partitioning, never the results.
_BUCKET_RATINGS = 1_000_000
_TILES_PER_BUCKET = 16

_TOTALS = (
    "user_n bigint, user_total double, "
    "rated_genres array<string>, genre_counts array<bigint>, genre_totals array<double>"
)
_BIASES = {
    "user_n": "bigint",
    "user_bias": "double",
    "genre_counts": "array<bigint>",
    "genre_biases": "array<double>",
    "genre_sum": "double",
    "genre_k": "int",
}


def _to_list_array(
    group_indices: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Collect ``values`` into one list per group. The values must already be sorted by group index."""
    return pa.ListArray.from_arrays(
        np.append(0, np.bincount(group_indices).cumsum()), values
    )


class _Sums:
    """Counts and sums of a tile's residuals (``left``), per user and per (user, genre) pair (``taste``)."""

    def __init__(self, tile: pa.Table):
        residuals = tile["left"].to_numpy()
        self.user, self.user_ids = dictionary_encode(tile["user_id"].combine_chunks())
        self.n, self.total = np.bincount(self.user), np.bincount(self.user, residuals)
        self.row, genre_codes, self.genres = explode_genre_keys(
            tile["genre_list"].combine_chunks()
        )
        user_genre_keys, self.taste = np.unique(
            self.user[self.row] * len(self.genres) + genre_codes, return_inverse=True
        )
        self.taste_user, self.taste_genre = np.divmod(user_genre_keys, len(self.genres))
        self.taste_n, self.taste_total = np.bincount(self.taste), np.bincount(
            self.taste, residuals[self.row]
        )

    def per_user(self) -> pa.Table:
        genre_stats = {
            "rated_genres": self.genres.take(self.taste_genre),
            "genre_counts": self.taste_n,
            "genre_totals": self.taste_total,
        }
        list_columns = {
            name: _to_list_array(self.taste_user, values)
            for name, values in genre_stats.items()
        }
        return pa.table(
            {"user_id": self.user_ids, "user_n": self.n, "user_total": self.total}
            | list_columns
        )

    def per_rating(
        self, user_penalty: float, genre_penalty: float
    ) -> dict[str, np.ndarray | pa.Array]:
        user_bias = self.total / (self.n + user_penalty)
        genre_bias = (self.taste_total - self.taste_n * user_bias[self.taste_user]) / (
            self.taste_n + genre_penalty
        )
        return {
            "user_n": self.n[self.user],
            "user_bias": user_bias[self.user],
            "genre_counts": _to_list_array(self.row, self.taste_n[self.taste]),
            "genre_biases": _to_list_array(self.row, genre_bias[self.taste]),
            "genre_sum": np.bincount(self.row, genre_bias[self.taste]),
            "genre_k": np.bincount(self.row).astype(np.int32),
        }


def compute_num_buckets(ratings: DataFrame, n: int) -> int:
    """Return a bucket count for ``n`` ratings that bounds the rows per task, regardless of the session config."""
    return max(estimate_num_tasks(ratings), math.ceil(n / _BUCKET_RATINGS))


@dataclass(frozen=True)
class UserTiles:
    """Cleaned ratings, materialized in ``stored`` with a ``tile`` column and their movie features.

    ``busy_users`` are hot keys that would overload a task, so they are excluded from the tiles.
    """

    stored: DataFrame
    busy_users: list[int]

    @classmethod
    def of(cls, ratings: DataFrame, n: int, movies: DataFrame) -> "UserTiles":
        """Join ``n`` ratings with ``movies`` and partition them into tiles."""
        count = compute_num_buckets(ratings, n)
        busy_users = list(hot_keys(ratings, "user_id"))
        movie_features = movies.withColumn("genre_list", genre_list("genres")).drop(
            "genres"
        )
        return cls.dealing(
            partitioned_lookup_join(ratings, movie_features, "movie_id", count),
            count,
            busy_users,
        )

    @classmethod
    def dealing(
        cls, enriched_ratings: DataFrame, count: int, busy_users: list[int]
    ) -> "UserTiles":
        """Partition ratings that already have movie features into tiles, written to ``count`` buckets."""
        spark = enriched_ratings.sparkSession
        bucket_spec = BucketSpec("tile", count)
        tile = pmod(xxhash64("user_id"), lit(count * _TILES_PER_BUCKET))
        rows = enriched_ratings.filter(~col("user_id").isin(busy_users)).withColumn(
            "tile", tile
        )
        bucket_spec.write(
            bucket_spec.deal(rows), path := new_scratch_path(spark), compression="zstd"
        )
        return cls(bucket_spec.read(spark, path, rows.schema), busy_users)

    @property
    def rows(self) -> DataFrame:
        """The stored rows, plus a ``genres`` array parsed from ``genre_list``."""
        return self.stored.withColumn("genres", split_genres("genre_list"))


def sum_in_tiles(rows: DataFrame) -> DataFrame:
    """Compute the equivalent of ``sum_by_user`` for ``UserTiles`` rows with residuals in ``left``."""
    tiles = rows.select("tile", "user_id", "genre_list", "left").groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _Sums(tile).per_user(),
        f"{rows[['user_id']].schema.toDDL()}, {_TOTALS}",
    )


def compute_tiled_biases(
    rows: DataFrame, user_penalty: float, genre_penalty: float, columns: Sequence[str]
) -> DataFrame:
    """Compute user and genre biases for ``UserTiles`` rows with residuals in ``left``.

    ``columns`` selects the input and bias columns to return. Arrays contain only the genres of the row's movie.
    """
    passthrough_cols = [name for name in columns if name not in _BIASES]
    bias_cols = [name for name in columns if name in _BIASES]

    def add_biases(tile: pa.Table) -> pa.Table:
        biases = _Sums(tile).per_rating(user_penalty, genre_penalty)
        return pa.table(
            {name: tile[name] for name in passthrough_cols}
            | {name: biases[name] for name in bias_cols}
        )

    schema = ", ".join(
        [
            rows.select(passthrough_cols).schema.toNullable().toDDL(),
            *(f"{name} {_BIASES[name]}" for name in bias_cols),
        ]
    )
    input_cols = dict.fromkeys(
        ["tile", "user_id", "genre_list", "left", *passthrough_cols]
    )
    return rows.select(*input_cols).groupBy("tile").applyInArrow(add_biases, schema)
