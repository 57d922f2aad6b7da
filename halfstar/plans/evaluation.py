"""Model evaluation and error analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.jobs.bucketed import bucket_snapshot
from halfstar.jobs.intervals import calibrate_intervals
from halfstar.model import evaluation
from halfstar.model.backtest import backtest_by_year
from halfstar.operators.cleaning import get_latest_ratings
from halfstar.operators.joins import stack
from halfstar.plans.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path


def rmse_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and hold-out error after each effect is added."""
    dataset = Dataset(spark, data_dir)
    scored_splits = {
        "train": dataset.model.predict_training(dataset.clean),
        "holdout": dataset.scored,
    }
    errors = {
        split: evaluation.error_by_stage(scored, dataset.model.mu)
        for split, scored in scored_splits.items()
    }
    return stack(
        *(
            stage_errors.select(lit(split).alias("side"), "*")
            for split, stage_errors in errors.items()
        )
    )


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's hold-out RMSE and whether it meets the target."""
    return evaluation.overall_error(Dataset(spark, data_dir).scored)


def compare_genre_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions and RMSE across the genre averaging modes."""
    dataset = Dataset(spark, data_dir)
    return evaluation.error_by_genre_mode(dataset.training, dataset.holdout)


def large_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten hold-out predictions with an absolute error above one star."""
    return evaluation.get_first_large_errors(Dataset(spark, data_dir).scored)


def half_star_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty hold-out predictions, rounded to half stars, with their actual ratings."""
    dataset = Dataset(spark, data_dir)
    return evaluation.showcase(dataset.model, dataset.holdout, dataset.movies)


def half_star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual ratings and half-star predictions over the full hold-out set."""
    return evaluation.half_star_confusion_matrix(Dataset(spark, data_dir).scored)


def error_by_genre_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the hold-out error by genre and age bucket."""
    return evaluation.error_by_genre_and_age(Dataset(spark, data_dir).scored)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the hold-out error by the user's and movie's training rating counts, including cold starts."""
    dataset = Dataset(spark, data_dir)
    return evaluation.error_by_support(dataset.scored, dataset.model.mu)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute error per genre."""
    return evaluation.error_quantiles(Dataset(spark, data_dir).scored)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the predictions rank each user's hold-out movies, using NDCG."""
    return evaluation.ranking_quality(Dataset(spark, data_dir).scored)


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the hold-out RMSE, to distinguish real improvements from noise."""
    return evaluation.bootstrap_rmse(Dataset(spark, data_dir).scored)


def learn_effect_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each effect on the hold-out set. The model itself gives each a weight of one."""
    return evaluation.fit_effect_weights(Dataset(spark, data_dir).scored)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie and user effects on each year, training on all earlier years."""
    return backtest_by_year(get_latest_ratings(Dataset(spark, data_dir).log))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals for the hold-out set, calibrated on half of it by user rating count."""
    return calibrate_intervals(spark, data_dir, new_scratch_path(spark))


def user_errors_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's training and hold-out RMSE, scoring, aggregating and joining within a snapshot's buckets."""
    return bucket_snapshot(spark, data_dir, new_scratch_path(spark)).user_errors()
