"""Queries that fit the bias model's effects, individually and jointly, and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.jobs import bucketed, modelling, promotion
from halfstar.model import inspection
from halfstar.model.backfit import backfit
from halfstar.model.biases import GenreMode, Penalties, explode_genre_biases
from halfstar.model.evaluation import PREDICTION_COLUMNS
from halfstar.model.history import point_in_time_effects
from halfstar.model.training import (
    fold_in_users,
    global_mean_rating,
    movie_bias_expr,
    sum_by_movie,
)
from halfstar.operators.cleaning import get_latest_ratings
from halfstar.operators.profiles import screen_effects
from halfstar.plans.dataset import Dataset
from halfstar.sources.replay import stage_zip_files
from halfstar.sources.scratch import new_scratch_path, store
from halfstar.sources.tables import read_table, table_path


def movie_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's bias from the global mean, shrunk toward zero for movies with few ratings."""
    movie_totals = store(
        sum_by_movie(get_latest_ratings(read_table(spark, data_dir, "ratings")))
    )
    return movie_totals.select(
        "movie_id",
        col("movie_n").alias("n"),
        (col("movie_total") / col("movie_n")).alias("avg_rating"),
        movie_bias_expr(global_mean_rating(movie_totals), Penalties().movie).alias(
            "movie_bias"
        ),
    )


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's bias after removing the movie effect."""
    return (
        Dataset(spark, data_dir)
        .plain_training.user_biases()
        .withColumnRenamed("user_n", "n")
    )


def genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias per user and genre after removing the movie and user effects."""
    return explode_genre_biases(Dataset(spark, data_dir).training.user_biases()).drop(
        "user_bias"
    )


def user_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre term of every training rating, in each of the three genre modes."""
    return inspection.genre_terms(Dataset(spark, data_dir).training)


def recency_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of a movie's age on its ratings, in each of the three genre modes."""
    return inspection.recency_bias_by_genre_mode(Dataset(spark, data_dir).training)


def movie_age_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias per movie and age bucket after removing the movie, user and genre effects."""
    return inspection.recency_bias_by_movie(Dataset(spark, data_dir).training)


def shrunk_means_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen release year, rating year, title and genre list as candidate effects."""
    data = Dataset(spark, data_dir)
    return screen_effects(data.counted, data.movies, Penalties().movie)


def backfit_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie and user effects after ten backfitting iterations."""
    return backfit(Dataset(spark, data_dir).plain_training)


def fit_effects_jointly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four effects jointly to convergence, save the model, and return all estimates."""
    return modelling.train_joint_model(
        spark, data_dir, new_scratch_path(spark)
    ).estimates()


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and genre biases for new users in the rating feed, without refitting the model."""
    data = Dataset(spark, data_dir)
    new_user_biases = fold_in_users(
        data.training, get_latest_ratings(data.table("rating_feed"))
    )
    return explode_genre_biases(new_user_biases).select(
        "user_id", "genre", "user_bias", "n", "genre_bias"
    )


def predict_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings with the movie effect alone, then with the user effect added."""
    data = Dataset(spark, data_dir)
    return inspection.predict_by_stage(data.plain_training, data.holdout.drop("ts"))


def predict_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted terms and in-sample prediction for every training rating."""
    data = Dataset(spark, data_dir)
    return (
        data.training.fit(read_once=True)
        .predict_training(data.clean)
        .select(*PREDICTION_COLUMNS)
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings with all four effects."""
    return Dataset(spark, data_dir).scored.select(*PREDICTION_COLUMNS)


def predict_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ratings and user effects bucketed by user, then predict the holdout ratings without shuffling by user."""
    return bucketed.bucket_snapshot(
        spark, data_dir, new_scratch_path(spark)
    ).holdout_predictions()


def predict_holdout_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings in ``AS_CODED`` mode, where the genre average includes neighbouring biases."""
    data = Dataset(spark, data_dir)
    return (
        data.training.fit(mode=GenreMode.AS_CODED)
        .predict(data.holdout)
        .select(*PREDICTION_COLUMNS)
    )


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then read back all of its estimates."""
    return modelling.train_model(spark, data_dir, new_scratch_path(spark)).estimates()


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prediction request with a saved model."""
    requests_path = table_path(data_dir, "score_requests")
    return modelling.score_requests(
        spark,
        Dataset(spark, data_dir).model_folder,
        requests_path,
        new_scratch_path(spark),
    )


def validate_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the raw zip archives to the model's holdout RMSE."""
    source_dir = stage_zip_files(read_table(spark, data_dir, "rating_archives"))
    return modelling.validate_archives(spark, source_dir, new_scratch_path(spark))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on historical and feed ratings, and promote the new model if it beats the saved one on the holdout set."""
    return promotion.retrain_and_promote(spark, data_dir, new_scratch_path(spark))


def point_in_time_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean, movie effect and user effect for each rating using only earlier ratings."""
    return point_in_time_effects(Dataset(spark, data_dir).clean)
