"""Model training: each effect is the regularized mean of the residuals from the preceding effects.

Only counts and sums are materialized. Penalties are applied to those aggregates, so changing a penalty
does not rescan the ratings unless it changes the residuals of a later effect.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.genres import get_genre_value, to_genre_keys, split_genres
from halfstar.functions.numbers import double, null_to_zero, shrink_to_zero
from halfstar.model.biases import BiasModel, GenreMode, Penalties, join_biases
from halfstar.model.user_tiles import UserTiles, compute_tiled_biases, sum_in_tiles
from halfstar.operators.cleaning import materialize_latest_ratings
from halfstar.operators.features import age_bucket_at_rating, extract_movie_features
from halfstar.operators.joins import (
    null_safe_join,
    lookup_join,
    lookup_movie_and_user,
    stack,
)
from halfstar.runtime import fits_broadcast
from halfstar.sources.scratch import store

Transform = Callable[[DataFrame], DataFrame]


def residual(mu: float | None, *terms: Column | str) -> Column:
    """Return the rating minus the mean and the given terms, treating null terms as 0."""
    result = col("rating") - double(mu)
    for term in terms:
        result -= null_to_zero(term)
    return result


def sum_by_movie(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per movie into a count (``movie_n``) and a sum (``movie_total``)."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("movie_n"), F.sum("rating").alias("movie_total")
    )


def movie_excess(mu: Column) -> Column:
    """Return the sum of a movie's mean-centered ratings, computed from its ``sum_by_movie`` row."""
    return col("movie_n") * (col("movie_total") / col("movie_n") - mu)


def movie_bias_expr(mu: Column, penalty: Column | float) -> Column:
    """Return a movie's bias, computed from its ``sum_by_movie`` row."""
    return shrink_to_zero(movie_excess(mu), col("movie_n"), penalty)


def global_mean_rating(movie_totals: DataFrame) -> Column:
    """Return the global mean rating as a scalar subquery."""
    return movie_totals.agg(F.sum("movie_total") / F.sum("movie_n")).scalar()


def sum_by_user(df: DataFrame, residual_col: Column) -> DataFrame:
    """Aggregate residuals per user into a count (``user_n``) and a sum (``user_total``).

    If ``df`` has a ``genres`` column, ``genre_counts`` and ``genre_totals`` hold the same aggregates for each of the
    user's ``rated_genres``. These arrays are pre-aggregated, so they grow with the number of genres, not ratings.
    """
    if "genres" not in df.columns:
        return df.groupBy("user_id").agg(
            count("*").alias("user_n"), F.sum(residual_col).alias("user_total")
        )
    genre_with_position = posexplode(to_genre_keys("genres")).alias("at", "genre")
    exploded = df.select("user_id", residual_col.alias("left"), genre_with_position)
    # A rating counts in full toward each of its genres. User totals use only its first genre to avoid double counting.
    is_first = col("at") == 0
    user_genre_totals = exploded.groupBy("user_id", "genre").agg(
        count("*").alias("n"),
        F.sum("left").alias("total"),
        count_if(is_first).alias("first_n"),
        F.sum(when(is_first, col("left"))).alias("first_total"),
    )
    grouped_by_user = user_genre_totals.repartition("user_id").groupBy("user_id")
    return grouped_by_user.agg(
        F.sum("first_n").alias("user_n"),
        F.sum("first_total").alias("user_total"),
        collect_list(struct("genre", "n", "total")).alias("sums"),
    ).select(
        "user_id",
        "user_n",
        "user_total",
        col("sums.genre").alias("rated_genres"),
        col("sums.n").alias("genre_counts"),
        col("sums.total").alias("genre_totals"),
    )


def compute_user_effects(user_totals: DataFrame, penalties: Penalties) -> DataFrame:
    """Build the model's user table from the output of ``sum_by_user``."""
    users = user_totals.withColumn(
        "user_bias", shrink_to_zero(col("user_total"), col("user_n"), penalties.user)
    )
    if "genre_totals" in user_totals.columns:
        biases = zip_with(
            "genre_counts",
            "genre_totals",
            lambda n, total: shrink_to_zero(
                total - n * col("user_bias"), n, penalties.genre
            ),
        )
        users = users.withColumn("genre_biases", biases)
    return users.drop("user_total", "genre_totals")


class TrainingSet:
    """Cleaned ratings and the aggregates shared by every model fitted on them.

    ``ratings`` is scanned once per effect, so it should be materialized. Without ``movies``,
    only the movie and user effects can be fitted. With ``movies``, ratings too large to broadcast are
    partitioned into ``UserTiles`` once, so later passes do not shuffle them again.

    To share work between training sets, pass precomputed ``totals`` from ``sum_by_movie`` and a
    ``lay_out`` factory that builds the tiles.
    """

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame | None = None,
        *,
        totals: DataFrame | None = None,
        lay_out: Callable[[], UserTiles] | None = None,
    ):
        self.ratings, self._lay_out = ratings, lay_out
        totals = sum_by_movie(ratings) if totals is None else totals
        if movies is not None:
            totals = totals.join(extract_movie_features(movies), "movie_id", "full")
        self.movie_totals = store(totals)
        n, total = self.movie_totals.agg(F.sum("movie_n"), F.sum("movie_total")).first()
        self.n: int = n or 0
        self.mu: float | None = total / n if n else None
        self._user_totals: dict[float, DataFrame] = {}
        self._age_totals: dict[Penalties, DataFrame] = {}

    @classmethod
    def from_log(
        cls, rating_log: DataFrame, movies: DataFrame | None = None
    ) -> "TrainingSet":
        """Clean a raw rating log and build a training set from the result."""
        return cls(materialize_latest_ratings(rating_log), movies)

    def movie_biases(self, penalties: Penalties = Penalties()) -> DataFrame:
        """Return the model's movie table."""
        bias = movie_bias_expr(double(self.mu), penalties.movie)
        return self.movie_totals.withColumn("movie_bias", bias).drop("movie_total")

    def user_by_user(
        self,
        penalties: Penalties,
        tiled_transform: Transform,
        untiled_transform: Transform,
    ) -> DataFrame:
        """Apply a per-user transformation to all users and union the results.

        ``tiled_transform`` receives the ``UserTiles`` rows with their ``movie_bias`` and its residual in ``left``.
        ``untiled_transform`` receives the plain ratings of users who are not in any tile.
        """
        if (tiles := self._tiles) is None:
            return untiled_transform(self.ratings)
        tiled_df = tiles.rows.withColumn(
            "movie_bias", movie_bias_expr(double(self.mu), penalties.movie)
        )
        results = [
            tiled_transform(
                tiled_df.withColumn("left", residual(self.mu, "movie_bias"))
            )
        ]
        if tiles.busy_users:
            results.append(
                untiled_transform(
                    self.ratings.filter(col("user_id").isin(tiles.busy_users))
                )
            )
        return stack(*results)

    def user_totals(self, penalties: Penalties = Penalties()) -> DataFrame:
        """Return per-user sums of the movie effect's residuals, materialized once per movie penalty."""
        if penalties.movie not in self._user_totals:
            self._user_totals[penalties.movie] = store(self._sum_by_user(penalties))
        return self._user_totals[penalties.movie]

    def user_biases(
        self, penalties: Penalties = Penalties(), *, read_once: bool = False
    ) -> DataFrame:
        """Return the model's user table. With ``read_once``, skip materializing the user totals."""
        skip_cache = read_once and penalties.movie not in self._user_totals
        return compute_user_effects(
            self._sum_by_user(penalties) if skip_cache else self.user_totals(penalties),
            penalties,
        )

    def with_biases(
        self,
        df: DataFrame,
        penalties: Penalties = Penalties(),
        *,
        read_once: bool = False,
    ) -> DataFrame:
        """Add every effect except recency to ``df``; see ``join_biases`` and ``user_biases``.

        This set's own ``ratings`` need no join when tiled. Their arrays then contain only the movie's genres.
        """
        return self._attach(df, penalties, read_once).drop("genre_counts")

    def unexplained(self, mode: GenreMode = GenreMode.DOCUMENTED) -> Column:
        """Return the residual that the recency effect is fitted on, for a row of ``with_biases``."""
        return residual(self.mu, "movie_bias", "user_bias", mode.training_term())

    def age_totals(self, penalties: Penalties = Penalties()) -> DataFrame:
        """Return ``age_n`` and one residual sum column per genre mode for each age bucket. Materialized once."""
        base_penalties = replace(penalties, recency=0.0)
        if base_penalties not in self._age_totals:
            self._age_totals[base_penalties] = store(self._sum_by_age(base_penalties))
        return self._age_totals[base_penalties]

    def with_every_recency(
        self, df: DataFrame, penalties: Penalties = Penalties()
    ) -> DataFrame:
        """Extend ``with_biases`` with one recency bias column per genre mode, named after the mode."""
        biases = [
            shrink_to_zero(col(mode.value), col("age_n"), penalties.recency).alias(
                mode.value
            )
            for mode in GenreMode
        ]
        ages = self.age_totals(penalties).select(AGE_COLUMN, *biases)
        return null_safe_join(
            self.with_biases(df, penalties), broadcast(ages), [AGE_COLUMN], "left"
        )

    def fit(
        self,
        penalties: Penalties = Penalties(),
        mode: GenreMode = GenreMode.DOCUMENTED,
        *,
        read_once: bool = False,
    ) -> BiasModel:
        """Fit all four effects. Use ``read_once`` to skip materializing the user table, e.g. when only saving it."""
        bias = shrink_to_zero(col(mode.value), col("age_n"), penalties.recency)
        ages = self.age_totals(penalties).select(
            AGE_COLUMN, "age_n", bias.alias("recency_bias")
        )
        movies = self.movie_biases(penalties)
        users = self.user_biases(penalties, read_once=read_once)
        add_biases = partial(self._attach, penalties=penalties, read_once=read_once)
        return BiasModel(
            self.mu, self.n, penalties, mode, movies, users, ages, add_biases
        )

    @cached_property
    def _tiles(self) -> UserTiles | None:
        if "genres" not in self.movie_totals.columns or fits_broadcast(self.ratings):
            return None
        return (
            self._lay_out()
            if self._lay_out
            else UserTiles.of(self.ratings, self.n, self.movie_totals)
        )

    def _sum_by_user(self, penalties: Penalties) -> DataFrame:
        return self.user_by_user(
            penalties, sum_in_tiles, partial(self._sum_by_joining, penalties=penalties)
        )

    def _sum_by_joining(self, ratings: DataFrame, penalties: Penalties) -> DataFrame:
        movies = self.movie_biases(penalties).drop("movie_n", "release_year")
        joined_df = lookup_join(
            ratings.select("user_id", "movie_id", "rating"), movies, "movie_id"
        )
        return sum_by_user(joined_df, residual(self.mu, "movie_bias"))

    def _attach(
        self, df: DataFrame, penalties: Penalties, read_once: bool
    ) -> DataFrame:
        def add_joined_biases(input_df: DataFrame) -> DataFrame:
            # Without tiles, recomputing the user totals would require a shuffle.
            users = self.user_biases(
                penalties, read_once=read_once and self._tiles is not None
            )
            return join_biases(input_df, self.movie_biases(penalties), users)

        def add_hot_user_biases(hot_df: DataFrame) -> DataFrame:
            # This holds every rating of a few hot users, so other users' totals need not be materialized or shuffled.
            users = compute_user_effects(
                store(self._sum_by_joining(hot_df, penalties)), penalties
            )
            return join_biases(hot_df, self.movie_biases(penalties), users)

        def add_tiled_biases(tiled_df: DataFrame) -> DataFrame:
            movie_cols = ["movie_n", "genre_list", "release_year", "movie_bias"]
            user_cols = [
                "user_n",
                "user_bias",
                "genre_counts",
                "genre_biases",
                "genre_sum",
                "genre_k",
            ]
            return (
                compute_tiled_biases(
                    tiled_df,
                    penalties.user,
                    penalties.genre,
                    [*df.columns, *movie_cols, *user_cols],
                )
                .withColumn("genres", split_genres("genre_list"))
                .withColumns(
                    {
                        "rated_genres": to_genre_keys("genres"),
                        AGE_COLUMN: age_bucket_at_rating(),
                    }
                )
                .drop("genre_list")
            )

        use_tiles = df is self.ratings and self._tiles is not None
        return (
            self.user_by_user(penalties, add_tiled_biases, add_hot_user_biases)
            if use_tiles
            else add_joined_biases(df)
        )

    def _sum_by_age(self, penalties: Penalties) -> DataFrame:
        if "genres" not in self.movie_totals.columns:
            raise ValueError("the genre and recency effects need a movie catalogue")
        # Among ratings with the same number of genres, every mode's term is linear in the biases.
        # The ratings can therefore be averaged first, which keeps the scan in whole-stage codegen.
        genres = to_genre_keys("genres")
        num_genres = col("genre_k")
        terms = ["rating", "movie_bias", "user_bias"]
        mean_terms = [avg(name).alias(name) for name in terms]

        def aggregate_untiled(ratings: DataFrame) -> DataFrame:
            return (
                lookup_movie_and_user(
                    ratings, self.movie_biases(penalties), self.user_biases(penalties)
                )
                .withColumns(
                    {AGE_COLUMN: age_bucket_at_rating(), "genre_k": size(genres)}
                )
                .withColumn("genre", explode(genres))
                .groupBy(AGE_COLUMN, "genre_k")
                .agg(
                    (count("*") / num_genres).cast("long").alias("n"),
                    (
                        avg(get_genre_value("genre_biases", col("genre"))) * num_genres
                    ).alias("genre_sum"),
                    *mean_terms,
                )
            )

        def aggregate_tiled(tiled_df: DataFrame) -> DataFrame:
            with_age = tiled_df.withColumn(AGE_COLUMN, age_bucket_at_rating())
            return (
                compute_tiled_biases(
                    with_age,
                    penalties.user,
                    penalties.genre,
                    [AGE_COLUMN, "genre_k", "genre_sum", *terms],
                )
                .groupBy(AGE_COLUMN, "genre_k")
                .agg(
                    count("*").alias("n"),
                    avg("genre_sum").alias("genre_sum"),
                    *mean_terms,
                )
            )

        means = self.user_by_user(penalties, aggregate_tiled, aggregate_untiled)
        totals = [
            F.sum(col("n") * self.unexplained(mode)).alias(mode.value)
            for mode in GenreMode
        ]
        return means.groupBy(AGE_COLUMN).agg(F.sum("n").alias("age_n"), *totals)


def fold_in_users(
    training: TrainingSet, ratings: DataFrame, penalties: Penalties = Penalties()
) -> DataFrame:
    """Build a user table for the new users in cleaned ``ratings``, keeping the mean and movie effects fixed."""
    new_user_ratings = lookup_join(
        ratings, training.ratings.select("user_id").distinct(), "user_id", "left_anti"
    )
    joined_df = lookup_join(
        store(new_user_ratings), training.movie_biases(penalties), "movie_id"
    )
    return compute_user_effects(
        sum_by_user(joined_df, residual(training.mu, "movie_bias")), penalties
    )
