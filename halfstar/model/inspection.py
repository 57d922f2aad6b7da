"""Diagnostic views of a fitted model: intermediate predictions and per-rating genre biases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull, lit, transform

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.genres import get_genre_value, to_genre_keys, key_to_genre
from halfstar.functions.numbers import double, row_mean, shrink_to_zero, shrunk_mean
from halfstar.model.biases import GenreMode, Penalties
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR
from halfstar.operators.reshape import (
    column_names,
    collect_genre_vocabulary,
    expand_genre_columns,
    unpivot_by_genre,
)
from halfstar.operators.sampling import SAMPLE_SEED, sample_with_titles
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import store
from halfstar.sources.tables import create_small_table


def predict_by_stage(
    training: TrainingSet, df: DataFrame, penalties: Penalties = Penalties()
) -> DataFrame:
    """Add ``movie_pred`` and ``user_pred``, keeping only rows whose movie and user both have a fitted bias."""
    movie_pred = double(training.mu) + col("movie_bias")
    return (
        training.with_biases(df, penalties)
        .filter(isnotnull("movie_n") & isnotnull("user_n"))
        .select(
            *df.columns,
            movie_pred.alias("movie_pred"),
            (movie_pred + col("user_bias")).alias("user_pred"),
        )
    )


def genre_terms(training: TrainingSet, penalties: Penalties = Penalties()) -> DataFrame:
    """Return each training rating's genre count ``k`` and its genre term in each mode."""
    terms = [mode.training_term().alias(mode.value) for mode in GenreMode]
    return training.with_biases(training.ratings, penalties).select(
        *PAIR, col("genre_k").alias("k"), *terms
    )


def recency_bias_by_genre_mode(
    training: TrainingSet, penalties: Penalties = Penalties()
) -> DataFrame:
    """Compute the recency bias for each age bucket and genre mode."""
    modes = [mode.value for mode in GenreMode]
    unpivoted = training.age_totals(penalties).unpivot(
        [AGE_COLUMN, "age_n"], modes, "genre_mode", "total"
    )
    bias = shrink_to_zero(col("total"), col("age_n"), penalties.recency)
    return unpivoted.select(
        "genre_mode", AGE_COLUMN, col("age_n").alias("n"), bias.alias("recency_bias")
    )


def recency_bias_by_movie(
    training: TrainingSet, penalties: Penalties = Penalties()
) -> DataFrame:
    """Fit the recency effect per movie and age bucket instead of per age bucket alone."""
    grouped = training.with_biases(training.ratings, penalties).groupBy(
        "movie_id", AGE_COLUMN
    )
    return grouped.agg(
        count("*").alias("n"),
        shrunk_mean(training.unexplained(), penalties.recency).alias("age_bias"),
    )


def genre_terms_by_mode(
    training: TrainingSet, df: DataFrame, penalties: Penalties = Penalties()
) -> DataFrame:
    """Return each new row's scoring-time genre term in each mode."""
    terms = [mode.scoring_term(col(mode.value)).alias(mode.value) for mode in GenreMode]
    return training.with_every_recency(df, penalties).select(*PAIR, *terms)


def explode_genres_with_bias(
    training: TrainingSet,
    df: DataFrame,
    penalties: Penalties = Penalties(),
    *,
    read_once: bool = False,
) -> DataFrame:
    """Explode rows by ``genre``, adding the user's ``genre_bias`` and the mean across genres, ``user_genre_bias``."""
    joined = training.with_biases(df, penalties, read_once=read_once)
    exploded = joined.withColumn("key", explode(to_genre_keys("genres")))
    return exploded.select(
        *df.columns,
        key_to_genre("key").alias("genre"),
        get_genre_value("genre_biases", col("key")).alias("genre_bias"),
        GenreMode.DOCUMENTED.training_term().alias("user_genre_bias"),
    )


def sample_genre_biases(
    training: TrainingSet,
    movies: DataFrame,
    n: int = 5,
    seed: int = SAMPLE_SEED,
    penalties: Penalties = Penalties(),
    *,
    read_once: bool = False,
) -> DataFrame:
    """Apply ``explode_genres_with_bias`` to a sample of training ratings, including their movie titles."""
    exploded = explode_genres_with_bias(
        training,
        sample_with_titles(training.ratings, movies, n, seed),
        penalties,
        read_once=read_once,
    )
    return exploded.select(
        *PAIR, "genre", "title", "rating", "genre_bias", "user_genre_bias"
    )


def pivot_genre_biases(
    df: DataFrame, keys: Sequence[str] = PAIR
) -> tuple[DataFrame, list[str]]:
    """Pivot ``TrainingSet.with_biases`` output to one column per genre; return the wide table and its genres.

    Each cell holds the user's bias for the genre, or null if the user has none or the movie lacks that genre.
    """
    genres = to_genre_keys("genres")
    biases = transform(genres, lambda genre: get_genre_value("genre_biases", genre))
    bias_arrays = store(
        df.select(*keys, genres, biases).toDF(*keys, "rated_genres", "genre_biases")
    )
    vocabulary = collect_genre_vocabulary(bias_arrays)
    return (
        expand_genre_columns(
            bias_arrays,
            keys,
            vocabulary,
            lambda genre: get_genre_value("genre_biases", genre),
        ),
        vocabulary,
    )


def write_wide_genre_table(
    training: TrainingSet, ratings: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Write the pivoted genre biases and their row mean to ``wide``, and the genre-to-column mapping to ``columns``.

    Returns the non-null cells, read back from the written table in long format.
    """
    keys = [*PAIR, "rating", "user_genre_bias"]
    with_mean_bias = training.with_biases(ratings).withColumn(
        "user_genre_bias", GenreMode.DOCUMENTED.training_term()
    )
    wide, genres = pivot_genre_biases(with_mean_bias, keys)
    column_mapping = create_small_table(
        ratings.sparkSession,
        column_names(genres, keys).items(),
        "genre string, name string",
    )
    tables = folder.tables(
        wide=lambda: wide,
        columns=lambda: column_mapping.withColumn("genre", key_to_genre("genre")),
    )
    unpivoted = unpivot_by_genre(tables["wide"], keys, genres, "genre_bias")
    return unpivoted.select(
        *PAIR,
        "genre",
        "rating",
        "genre_bias",
        "user_genre_bias",
        lit(len(genres)).alias("n_columns"),
    )


def genre_matrix(users: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return one row per user, with a bias column per genre (null if unrated) and the row mean ``mean_bias``."""
    wide = expand_genre_columns(
        users, ["user_id"], genres, lambda genre: get_genre_value("genre_biases", genre)
    )
    return wide.select("*", row_mean(wide.columns[1:]).alias("mean_bias"))
