"""Entry points for the streaming jobs, which read files from landing directories.

Each job runs until it is stopped or, with ``once``, until all available input is processed, and then returns
its current result. When restarted with the same output folder, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import SECONDS_PER_DAY, SECONDS_PER_WEEK
from halfstar.model.biases import Penalties
from halfstar.sources.archives import stream_zip_files
from halfstar.sources.tables import (
    FEED_SCHEMA,
    FEED_DELIVERIES_SCHEMA,
    REQUEST_DELIVERIES_SCHEMA,
    REQUESTS_SCHEMA,
    read_table,
)
from halfstar.streaming.activity import (
    PUBLISH_INTERVAL_SECONDS,
    SESSION_GAP_SECONDS,
    LiveMovieBiases,
    RatingSessions,
    TrendingMovies,
)
from halfstar.streaming.deliveries import DeliveredRatings
from halfstar.streaming.inbox import Inbox, running
from halfstar.streaming.ingest import ArchiveIngestion, CurrentRatings
from halfstar.streaming.job import StreamJob
from halfstar.streaming.serving import (
    DailyErrors,
    RequestOutcomes,
    RequestScoring,
    Retraining,
)
from halfstar.streaming.silence import InactiveUsers
from halfstar.streaming.versions import FEED_START_TS, VersionedScoring

_POLL_INTERVAL_SECONDS = 5


def _run_streams(job: StreamJob, *streams: DataFrame, once: bool) -> DataFrame:
    with running(job.start(*streams, until_caught_up=once)) as queries:
        # Poll the queries in turn so that a failure in any of them is raised promptly.
        while queries:
            queries = [
                query
                for query in queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    return job.result()


def ingest_archives(
    spark: SparkSession, source: str, output: str, once: bool = False
) -> DataFrame:
    """Ingest zip files as they arrive and record the contents of each in an ingestion log."""
    return _run_streams(
        ArchiveIngestion(spark, output, source),
        stream_zip_files(spark, source),
        once=once,
    )


def keep_ratings_current(
    spark: SparkSession, feed: str, output: str, once: bool = False
) -> DataFrame:
    """Maintain the latest rating for each user and movie."""
    return _run_streams(
        CurrentRatings(spark, output),
        Inbox(spark, feed, FEED_SCHEMA).stream(),
        once=once,
    )


def keep_movie_biases_current(
    spark: SparkSession,
    feed: str,
    output: str,
    publish_seconds: int = PUBLISH_INTERVAL_SECONDS,
    once: bool = False,
) -> DataFrame:
    """Incrementally update the feed's mean rating and movie biases."""
    job = LiveMovieBiases(spark, output, publish_seconds=publish_seconds)
    _run_streams(job, Inbox(spark, feed, FEED_SCHEMA).stream(), once=once)
    return job.publish()


def track_trending_movies(
    spark: SparkSession, feed: str, output: str, once: bool = False
) -> DataFrame:
    """Track the ten most rated movies in each one-week sliding window."""
    return _run_streams(
        TrendingMovies(spark, output),
        Inbox(spark, feed, FEED_SCHEMA).stream(),
        once=once,
    )


def track_sessions(
    spark: SparkSession,
    feed: str,
    output: str,
    gap: int = SESSION_GAP_SECONDS,
    once: bool = False,
) -> DataFrame:
    """Group each user's ratings into sessions."""
    return _run_streams(
        RatingSessions(spark, output, gap),
        Inbox(spark, feed, FEED_SCHEMA).stream(),
        once=once,
    )


def answer_requests(
    spark: SparkSession,
    model_folder: str,
    requests: str,
    output: str,
    once: bool = False,
) -> DataFrame:
    """Score prediction requests with the latest saved model."""
    return _run_streams(
        RequestScoring(spark, output, model_folder),
        Inbox(spark, requests, REQUESTS_SCHEMA).stream(),
        once=once,
    )


def monitor_errors(
    spark: SparkSession, model_folder: str, feed: str, output: str, once: bool = False
) -> DataFrame:
    """Track the saved model's daily RMSE on live ratings."""
    return _run_streams(
        DailyErrors(spark, output, model_folder),
        Inbox(spark, feed, FEED_SCHEMA).stream(),
        once=once,
    )


def match_outcomes(
    spark: SparkSession, requests: str, feed: str, output: str, once: bool = False
) -> DataFrame:
    """Join each request to the ratings that follow it within one day."""
    streams = (
        Inbox(spark, requests, REQUESTS_SCHEMA).stream(),
        Inbox(spark, feed, FEED_SCHEMA).stream(),
    )
    return _run_streams(RequestOutcomes(spark, output), *streams, once=once)


def retrain(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    model_folder: str,
    output: str,
    penalties: Penalties = Penalties(),
    refit_seconds: int = SECONDS_PER_DAY,
    once: bool = False,
) -> DataFrame:
    """Save a new model version once per feed period, bootstrapping from the ratings in ``data_dir``."""
    job = Retraining(
        spark,
        output,
        model_folder,
        read_table(spark, data_dir, "movies"),
        penalties,
        refit_seconds,
    )
    job.begin_with(read_table(spark, data_dir, "ratings"))
    return _run_streams(job, Inbox(spark, feed, FEED_SCHEMA).stream(), once=once)


def watch_for_silence(
    spark: SparkSession,
    deliveries: str,
    output: str,
    gap: int = SECONDS_PER_WEEK,
    once: bool = False,
) -> DataFrame:
    """Record each period of user inactivity longer than ``gap`` seconds, and when the user becomes active again."""
    return _run_streams(
        InactiveUsers(spark, output, gap),
        Inbox(spark, deliveries, FEED_DELIVERIES_SCHEMA).stream(),
        once=once,
    )


def follow_deliveries(
    spark: SparkSession, deliveries: str, output: str, once: bool = False
) -> DataFrame:
    """Maintain the latest ratings from a feed in which redelivered records may differ from the originals."""
    return _run_streams(
        DeliveredRatings(spark, output),
        Inbox(spark, deliveries, FEED_DELIVERIES_SCHEMA).stream(),
        once=once,
    )


def serve_versions(
    spark: SparkSession,
    data_dir: str,
    requests: str,
    deliveries: str,
    output: str,
    start_ts: int = FEED_START_TS,
    period: int = SECONDS_PER_WEEK,
    penalties: Penalties = Penalties(),
    once: bool = False,
    feed_ended: bool = False,
) -> DataFrame:
    """Retrain once per period, bootstrapping from ``data_dir``, and score each request with its period's model version.

    Requests are buffered until the feed reaches their period, unless ``feed_ended`` is set.
    """
    history, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    job = VersionedScoring(spark, output, history, movies, start_ts, period, penalties)
    sources = Inbox(spark, requests, REQUEST_DELIVERIES_SCHEMA), Inbox(
        spark, deliveries, FEED_DELIVERIES_SCHEMA
    )
    predictions = _run_streams(
        job, *(source.stream() for source in sources), once=once or feed_ended
    )
    return job.finish() if feed_ended else predictions
