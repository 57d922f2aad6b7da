"""The fitted bias model and its scoring logic.

    pred = mu + movie_bias + user_bias + user_genre_bias + recency_bias

Genre biases are stored as an array column in the user table. Scoring therefore needs one join by
movie and one by user, and never has to explode ratings by genre and re-aggregate them.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    size,
    transform,
    try_divide,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.genres import get_genre_value, to_genre_keys, key_to_genre
from halfstar.functions.numbers import array_sum, double, null_to_zero
from halfstar.operators.features import age_bucket_at_rating
from halfstar.operators.joins import null_safe_join, lookup_movie_and_user, stack
from halfstar.sources.tables import create_small_table

EFFECTS = ("movie", "user", "genre", "recency")
BIAS_COLUMNS = ("movie_bias", "user_bias", "user_genre_bias", "recency_bias")


@dataclass(frozen=True)
class Penalties:
    """Regularization strength for each effect. The defaults were tuned on ten million ratings."""

    movie: float = 2.5
    user: float = 4.5
    genre: float = 15.0
    recency: float = 20.0

    def __post_init__(self) -> None:
        if not all(penalty >= 0 for penalty in astuple(self)):
            raise ValueError(f"penalties must not be negative: {self}")


class GenreMode(StrEnum):
    """Strategy for combining a user's biases for a movie's genres into a single term.

    ``DOCUMENTED`` is the simple mean. The other two reproduce results from scripts that average a
    range of columns and so include adjacent terms: the user bias during training (plus the simple
    mean in ``AS_CODED_TUNING``), and the recency bias during scoring.
    """

    DOCUMENTED = "documented"
    AS_CODED = "as_coded"
    AS_CODED_TUNING = "as_coded_tuning"

    def training_term(self) -> Column:
        """Compute the genre term for a training row from ``genre_sum``, ``genre_k`` and ``user_bias``."""
        genre_sum = col("genre_sum")
        genre_count = col("genre_k")
        mean = null_to_zero(try_divide(genre_sum, genre_count))
        if self is GenreMode.DOCUMENTED:
            return mean
        if self is GenreMode.AS_CODED:
            return (null_to_zero("user_bias") + genre_sum) / (genre_count + 1)
        return (null_to_zero("user_bias") + genre_sum + mean) / (genre_count + 2)

    def scoring_term(self, recency_bias: Column) -> Column:
        """Compute the genre term for a new row. ``recency_bias`` is null for ages not seen in training."""
        mean = GenreMode.DOCUMENTED.training_term()
        if self is GenreMode.DOCUMENTED:
            return mean
        return coalesce((recency_bias + col("genre_sum")) / (col("genre_k") + 1), mean)


def join_biases(df: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Left join the movie and user tables; their columns are null for unmatched ids.

    If the user table has genre biases, also add the columns from ``with_genre_sums``.
    """
    joined = lookup_movie_and_user(df, movies, users)
    return with_genre_sums(joined) if "genre_biases" in users.columns else joined


def with_genre_sums(joined: DataFrame) -> DataFrame:
    """Add the age bucket, and the sum (``genre_sum``) and count (``genre_k``) of the user's biases for the movie's genres."""
    biases = transform(
        to_genre_keys("genres"), lambda genre: get_genre_value("genre_biases", genre)
    )
    return (
        joined.withColumn("_known", array_compact(biases))
        .withColumns(
            {
                "genre_sum": array_sum("_known"),
                "genre_k": size("_known"),
                AGE_COLUMN: age_bucket_at_rating(),
            }
        )
        .drop("_known")
    )


def explode_genre_biases(users: DataFrame) -> DataFrame:
    """Explode the user table to one row per user and ``genre``, with ``n`` and ``genre_bias``."""
    entries = arrays_zip(
        col("rated_genres").alias("genre"),
        col("genre_counts").alias("n"),
        col("genre_biases").alias("genre_bias"),
    )
    return users.select("user_id", "user_bias", inline(entries)).withColumn(
        "genre", key_to_genre("genre")
    )


@dataclass(frozen=True)
class BiasModel:
    """A fitted model: the global mean of ``n`` training ratings and three bias tables.

    - ``movies``: movie_id, movie_n, movie_bias, genres, release_year. Catalogue movies with no
      ratings are included, with a null count and bias.
    - ``users``: user_id, user_n, user_bias, and the parallel arrays rated_genres, genre_counts and
      genre_biases.
    - ``ages``: years_since_release, age_n, recency_bias.

    A newly fitted model reuses its training set's join function as ``attach``, which is cheaper
    for the training ratings.
    """

    mu: float | None
    n: int
    penalties: Penalties
    mode: GenreMode
    movies: DataFrame
    users: DataFrame
    ages: DataFrame
    attach: Callable[[DataFrame], DataFrame] | None = field(
        default=None, repr=False, compare=False
    )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows that have ``user_id``, ``movie_id`` and ``ts``. No rows are dropped or duplicated.

        Adds the four bias terms (0 if unknown), the unclamped ``pred``, and the context columns
        ``genres``, ``years_since_release``, ``movie_n`` and ``user_n`` (null if unknown).
        """
        return self.add_up(self.with_biases(df), df.columns)

    def predict_training(self, ratings: DataFrame) -> DataFrame:
        """Score like ``predict``, but with the training-time genre term."""
        return self.add_up(self.with_biases(ratings), ratings.columns, as_fitted=True)

    def with_biases(self, df: DataFrame) -> DataFrame:
        """Add the ``join_biases`` columns from this model's tables."""
        return (
            self.attach(df) if self.attach else join_biases(df, self.movies, self.users)
        )

    def add_up(
        self, joined: DataFrame, columns: Sequence[str], as_fitted: bool = False
    ) -> DataFrame:
        """Compute predictions from the output of ``join_biases``, keeping the given ``columns``."""
        genre_term = (
            self.mode.training_term()
            if as_fitted
            else self.mode.scoring_term(col("recency_bias"))
        )
        with_recency = null_safe_join(
            joined, broadcast(self.ages), [AGE_COLUMN], "left"
        )
        terms = with_recency.withColumn("user_genre_bias", genre_term).select(
            *columns,
            "genres",
            AGE_COLUMN,
            "movie_n",
            "user_n",
            *(null_to_zero(term).alias(term) for term in BIAS_COLUMNS),
        )
        return terms.withColumn("pred", sum(map(col, BIAS_COLUMNS), double(self.mu)))

    def estimates(self) -> DataFrame:
        """Return all model parameters in one table, with the count ``n`` and ``estimate`` per ``term`` and group."""

        def select_term(
            name: str,
            table: DataFrame,
            keys: list[str],
            count_col: str,
            estimate_col: str,
        ) -> DataFrame:
            return table.select(lit(name), *keys, count_col, estimate_col).toDF(
                "term", *keys, "n", "estimate"
            )

        mean_df = create_small_table(
            self.movies.sparkSession, [(self.n, self.mu)], "n bigint, mu double"
        )
        return stack(
            select_term("mu", mean_df, [], "n", "mu"),
            select_term(
                "movie",
                self.movies.filter(isnotnull("movie_n")),
                ["movie_id"],
                "movie_n",
                "movie_bias",
            ),
            select_term("user", self.users, ["user_id"], "user_n", "user_bias"),
            select_term(
                "genre",
                explode_genre_biases(self.users),
                ["user_id", "genre"],
                "n",
                "genre_bias",
            ),
            select_term("recency", self.ages, [AGE_COLUMN], "age_n", "recency_bias"),
        ).select(
            "term",
            "user_id",
            "movie_id",
            "genre",
            col(AGE_COLUMN).alias("age"),
            "n",
            "estimate",
        )
