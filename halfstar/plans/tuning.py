"""Query plans for tuning the regularisation penalties."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import modelling
from halfstar.model.tuning import Tuner, cross_validate_movie_effect
from halfstar.operators.cleaning import get_latest_ratings
from halfstar.plans.dataset import Dataset
from halfstar.sources.replay import stage_zip_files
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_table


def tune_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE for each movie penalty."""
    data = Dataset(spark, data_dir)
    return Tuner.on_seen_rows(data.plain_training, data.holdout).movie_curve()


def tune_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE for each user penalty, with the movie effect fixed."""
    data = Dataset(spark, data_dir)
    return Tuner.on_seen_rows(data.plain_training, data.holdout).user_curve()


def tune_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE for each genre penalty, counting each holdout rating once per known genre."""
    data = Dataset(spark, data_dir)
    return Tuner.on_seen_rows(data.training, data.holdout).genre_curve()


def tune_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's holdout RMSE for each recency penalty."""
    data = Dataset(spark, data_dir)
    return Tuner.on_seen_rows(data.training, data.holdout).recency_curve()


def tune_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all four penalties by greedy search, one effect at a time."""
    return modelling.tune_penalties(spark, data_dir, new_scratch_path(spark))


def estimate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all four penalties from the variances in the training ratings, without a grid search or test set."""
    return modelling.estimate_penalties(spark, data_dir, new_scratch_path(spark))


def tune_movie_user_jointly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE for every pair of movie and user penalties, for comparison with greedy search."""
    data = Dataset(spark, data_dir)
    return Tuner.on_seen_rows(data.plain_training, data.holdout).joint_surface()


def cross_validate_movie_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold RMSE for each movie penalty, using 10-fold cross-validation instead of one test set."""
    return cross_validate_movie_effect(
        get_latest_ratings(read_table(spark, data_dir, "ratings"))
    )


def retune_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune the penalties against the full model's RMSE until they converge."""
    return modelling.retune_penalties(spark, data_dir, new_scratch_path(spark))


def tune_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored zip archives and tune all four penalties without using the final holdout set."""
    source = stage_zip_files(read_table(spark, data_dir, "rating_archives"))
    return modelling.tune_on_archives(spark, source, new_scratch_path(spark))


def tune_refit_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on a subset, refit on all training ratings, and evaluate on the holdout set."""
    return modelling.tune_and_refit(spark, data_dir)
