"""Query plans that run the streaming jobs to completion by replaying stored input."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.dataset import Dataset
from halfstar.sources.replay import (
    compute_batch_boundaries,
    split_into_batches,
    split_by_delivery_time,
)
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_table
from halfstar.streaming import activity, ingest, serving
from halfstar.streaming.deliveries import DeliveredRatings
from halfstar.streaming.inbox import replay
from halfstar.streaming.silence import InactiveUsers
from halfstar.streaming.versions import VersionedScoring


def _read_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(read_table(spark, data_dir, "rating_feed"), "received_ts")


def _read_request_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "score_requests"), "request_id"
    )


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they arrive and return the ingestion log summarising each archive's contents."""
    archive_batches = split_into_batches(
        read_table(spark, data_dir, "rating_archives"), "archive_id"
    )
    return replay(
        ingest.ArchiveIngestion(spark, new_scratch_path(spark)), archive_batches
    )


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating for each user and movie from the feed."""
    return replay(
        ingest.CurrentRatings(spark, new_scratch_path(spark)),
        _read_feed_batches(spark, data_dir),
    )


def stream_movie_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the global mean rating and the movie biases as ratings arrive."""
    job = activity.LiveMovieBiases(spark, new_scratch_path(spark), publish_seconds=0)
    replay(job, _read_feed_batches(spark, data_dir))
    return job.biases.read()


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most rated movies in each seven-day sliding window."""
    return replay(
        activity.TrendingMovies(spark, new_scratch_path(spark)),
        _read_feed_batches(spark, data_dir),
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's live ratings into sessions to identify bulk raters."""
    return replay(
        activity.RatingSessions(spark, new_scratch_path(spark)),
        _read_feed_batches(spark, data_dir),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests with a saved model as they arrive."""
    job = serving.RequestScoring(
        spark, new_scratch_path(spark), Dataset(spark, data_dir).model_folder
    )
    return replay(job, _read_request_batches(spark, data_dir)).drop("model_version")


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved model's daily RMSE on live ratings."""
    job = serving.DailyErrors(
        spark, new_scratch_path(spark), Dataset(spark, data_dir).model_folder
    )
    return replay(job, _read_feed_batches(spark, data_dir))


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the ratings for the same user and movie that follow it within a day."""
    return replay(
        serving.RequestOutcomes(spark, new_scratch_path(spark)),
        _read_request_batches(spark, data_dir),
        _read_feed_batches(spark, data_dir),
    )


def stream_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests while the model is retrained on the feed. Each prediction includes its ``model_version``."""
    data = Dataset(spark, data_dir)
    model_folder = new_scratch_path(spark)
    retraining_job = serving.Retraining(
        spark, new_scratch_path(spark), model_folder, data.movies
    )
    retraining_job.begin_with(data.log)
    feed_df = data.table("rating_feed")
    requests_df = data.table("score_requests")
    batch_boundaries = compute_batch_boundaries(feed_df, "received_ts")
    return serving.replay_with_retraining(
        serving.RequestScoring(spark, new_scratch_path(spark), model_folder),
        retraining_job,
        split_into_batches(requests_df, "ts", batch_boundaries),
        split_into_batches(feed_df, "received_ts", batch_boundaries),
    )


def stream_silent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users who are inactive for over a week while the feed is running, and when they return."""
    deliveries_df = read_table(spark, data_dir, "feed_deliveries")
    return replay(
        InactiveUsers(spark, new_scratch_path(spark)),
        *split_by_delivery_time(deliveries_df)
    )


def stream_current_ratings_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest ratings, deduplicating events redelivered in later batches and counting the duplicates."""
    deliveries_df = read_table(spark, data_dir, "feed_deliveries")
    return replay(
        DeliveredRatings(spark, new_scratch_path(spark)),
        *split_by_delivery_time(deliveries_df)
    )


def stream_retrain_and_serve_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model weekly as ratings arrive, and score each request with the model version for its week."""
    data = Dataset(spark, data_dir)
    job = VersionedScoring(spark, new_scratch_path(spark), data.log, data.movies)
    replay(
        job,
        *split_by_delivery_time(
            data.table("request_deliveries"), data.table("feed_deliveries")
        )
    )
    return job.finish()
