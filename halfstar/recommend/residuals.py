"""Residual ratings bucketed into tiles by user, with movies indexed by descending rating count.

A residual is stored as its components, ``value - movie_bias - user_bias``. Ratings have low cardinality and
popular movies have small indices, so the components compress far better than raw ids and residuals.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when, xxhash64

from halfstar.functions.numbers import double, shrink_to_zero
from halfstar.model.biases import Penalties
from halfstar.model.training import TrainingSet, movie_bias_expr, residual
from halfstar.model.user_tiles import compute_num_buckets
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import (
    hot_keys,
    lookup_join,
    partitioned_lookup_join,
    stack,
)
from halfstar.operators.ranks import exclusive_prefix_sums
from halfstar.sources.buckets import BucketSpec
from halfstar.sources.scratch import new_scratch_path, store


@dataclass(frozen=True)
class Residuals:
    """Materialized residual and movie tables. Only ``busy_users`` are salted across tiles, to avoid task skew.

    - ``rows``: tile, user_id, user_n, user_bias, movie (its index), movie_n, value, residual.
    - ``movies``: movie, movie_id, movie_n, movie_bias.
    """

    rows: DataFrame
    movies: DataFrame
    tiles: int
    busy_users: list[int]
    tile: Column

    @classmethod
    def of(cls, df: DataFrame) -> "Residuals":
        """Build from a materialized DataFrame with an arbitrary ``residual`` per user and movie."""
        training = TrainingSet(
            df.select(*PAIR, col("residual").cast("double").alias("rating"))
        )
        return cls.laying_out(training, col("rating"), lit(0.0), lambda *_: lit(0.0))

    @classmethod
    def laying_out(
        cls,
        training: TrainingSet,
        value: Column,
        movie_bias: Column,
        user_bias_fn: Callable[[Column, Column], Column],
    ) -> "Residuals":
        """Bucket the training ratings into tiles and compute their residuals.

        ``user_bias_fn`` receives the sum and count of a user's ``value - movie_bias``.
        """
        ratings = training.ratings.select(*PAIR, "rating")
        movies = _assign_movie_indices(training.movie_totals)
        spark = ratings.sparkSession
        bucket_spec = BucketSpec(
            "tile", compute_num_buckets(training.ratings, training.n)
        )
        hot_users = list(hot_keys(ratings, "user_id"))
        is_hot = col("user_id").isin(hot_users)
        tile = bucket_spec.even_key(
            spark, xxhash64("user_id", when(is_hot, col("movie"))), bucket_spec.count
        )
        rows = partitioned_lookup_join(
            ratings, movies, "movie_id", bucket_spec.count
        ).drop("movie_id")
        rows = bucket_spec.deal(rows.withColumn("tile", tile))

        user_aggs = {"total": F.sum(value - movie_bias), "n": count("*")}
        total, n = (
            agg.over(Window.partitionBy("tile", "user_id"))
            for agg in user_aggs.values()
        )
        if hot_users:
            hot_user_totals = (
                lookup_join(ratings.filter(is_hot), movies, "movie_id")
                .groupBy("user_id")
                .agg(*user_aggs.values())
            )
            rows = rows.join(
                broadcast(store(hot_user_totals.toDF("user_id", *user_aggs))),
                "user_id",
                "left",
            )
            total = coalesce("total", total)
            n = coalesce("n", n)
        rows = rows.withColumns(
            {"user_n": n, "user_bias": user_bias_fn(total, n)}
        ).drop(*user_aggs)
        bucket_spec.write(rows, path := new_scratch_path(spark), compression="zstd")

        derived_cols = {
            "value": value,
            "residual": value - movie_bias - col("user_bias"),
        }
        rows = (
            bucket_spec.read(spark, path, rows.schema)
            .withColumns(derived_cols)
            .drop("rating", "movie_total")
        )
        movies = movies.withColumn("movie_bias", movie_bias).drop("movie_total")
        return cls(rows, movies, bucket_spec.count, hot_users, tile)

    def attach(self, df: DataFrame, hot_users: list[int]) -> DataFrame:
        """Inner join ``df`` on ``user_id`` and ``movie`` to add the ``residual`` column.

        Under ``joining_in_buckets``, ``df`` is shuffled to match the tiles. Rows of ``hot_users`` are joined
        separately because they would skew their tiles.
        """
        is_hot = col("user_id").isin(hot_users)
        join_keys = ["user_id", "movie"]
        bucketed = BucketSpec("tile", self.tiles).deal(
            df.filter(~is_hot).withColumn("tile", self.tile)
        )
        bucket_joined = bucketed.join(
            self.rows.select("tile", *join_keys, "residual").hint("merge"),
            ["tile", *join_keys],
        )
        hot_joined = df.filter(is_hot).join(
            self.rows.filter(is_hot).select(*join_keys, "residual"), join_keys
        )
        return stack(bucket_joined.drop("tile"), hot_joined)


def _assign_movie_indices(movie_totals: DataFrame) -> DataFrame:
    rated = movie_totals.filter(col("movie_n") > 0).select(
        "movie_id", "movie_n", "movie_total"
    )
    with_sort_keys = rated.withColumns(
        {"_all": lit(0), "_order": -col("movie_n"), "movie": lit(1)}
    )
    return store(
        exclusive_prefix_sums(
            with_sort_keys, ["_all"], ["_order", "movie_id"], ["movie"]
        ).drop("_all", "_order")
    )


def compute_residuals(
    training: TrainingSet, penalties: Penalties = Penalties()
) -> Residuals:
    """Subtract the global mean and the movie and user biases from the training ratings."""
    movie_bias = movie_bias_expr(double(training.mu), penalties.movie)
    return Residuals.laying_out(
        training,
        residual(training.mu),
        movie_bias,
        lambda *sums: shrink_to_zero(*sums, penalties.user),
    )
