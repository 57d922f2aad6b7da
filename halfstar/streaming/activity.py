"""Streaming aggregations over the rating feed: live movie biases, trending movies and user sessions."""

import math
import threading
import time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    shiftright,
    try_add,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import SECONDS_PER_DAY, is_valid_timestamp, to_utc_date
from halfstar.model.biases import Penalties
from halfstar.model.training import global_mean_rating, movie_bias_expr, sum_by_movie
from halfstar.operators.cleaning import filter_valid_ratings
from halfstar.operators.ranks import top_k_per_group
from halfstar.sources.batches import OverwriteTable, UpsertTable
from halfstar.streaming.job import StreamJob, deduplicate_events

SESSION_GAP_SECONDS = 1800
PUBLISH_INTERVAL_SECONDS = 300
WEEK_DAYS = 7

_WINDOW_KEYS = ("window_start", "movie_id")


def _mean_rating(count_col: str) -> Column:
    return (col("total") / col(count_col)).alias("avg_rating")


def _merge_movie_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in ("movie_n", "movie_total"))
    )


class LiveMovieBiases(StreamJob):
    """Incrementally maintains the global mean rating and movie biases. All events count, including re-ratings.

    Each micro-batch updates only the sums of the movies it contains. ``result`` is computed from these sums,
    so it is always current. A change in the mean affects every bias, so the materialized ``biases`` table is
    rewritten at most once per ``publish_seconds``. A timer publishes pending changes even if the feed goes idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        penalty: float = Penalties().movie,
        publish_seconds: int = PUBLISH_INTERVAL_SECONDS,
    ):
        super().__init__(spark, output)
        self.penalty = penalty
        self.publish_seconds = publish_seconds
        sums_schema = "movie_id bigint, movie_n bigint, movie_total double"
        self.sums = UpsertTable(
            spark, self.path("sums"), sums_schema, ["movie_id"], _merge_movie_sums
        )
        self.biases = OverwriteTable(
            spark,
            self.path("biases"),
            "movie_id bigint, n bigint, mu double, movie_bias double",
        )
        self._published_at = -math.inf
        self._timer: threading.Timer | None = None
        self._tables_lock = threading.RLock()

    def start(
        self, feed: DataFrame, until_caught_up: bool = False
    ) -> list[StreamingQuery]:
        # A previous run may have stopped before the timer published its pending changes.
        self.publish()
        return super().start(feed, until_caught_up=until_caught_up)

    def transform(self, feed: DataFrame) -> DataFrame:
        return deduplicate_events(
            filter_valid_ratings(feed, ["movie_id"]).select(
                "event_id", "movie_id", "rating"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._tables_lock:
            self.sums.upsert(batch_id, sum_by_movie(batch_df))
            delay_seconds = self._published_at + self.publish_seconds - time.monotonic()
            if delay_seconds <= 0:
                self.publish()
            elif self._timer is None:
                self._timer = threading.Timer(delay_seconds, self.publish)
                self._timer.daemon = True
                self._timer.start()

    def publish(self) -> DataFrame:
        """Refresh and return the biases table, which is versioned by the ID of the last micro-batch it includes."""
        with self._tables_lock:
            if self._timer is not None:
                self._timer.cancel()
                self._timer = None
            batch_id = self.sums.last_batch()
            if batch_id is not None and not self.biases.versions.has(batch_id):
                self.biases.replace(batch_id, self.result())
                self._published_at = time.monotonic()
            return self.biases.read()

    def result(self) -> DataFrame:
        sums = self.sums.read()
        bias = movie_bias_expr(col("mu"), self.penalty).alias("movie_bias")
        return sums.withColumn("mu", global_mean_rating(sums)).select(
            "movie_id", col("movie_n").alias("n"), "mu", bias
        )


def _merge_window_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*_WINDOW_KEYS).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


class TrendingMovies(StreamJob):
    """Ranks the ``k`` most-rated movies in seven-day sliding windows that start at each UTC midnight.

    Only events received within a day of their event time are counted; later ones go to ``late_events``.
    The sums are stored in a table rather than in watermarked state, so an on-time event is counted no
    matter how late its file arrives.
    """

    def __init__(self, spark: SparkSession, output: str, k: int = 10):
        super().__init__(spark, output)
        self.k = k
        schema = "window_start date, movie_id bigint, n bigint, total double"
        self.windows = UpsertTable(
            spark, self.path("windows"), schema, _WINDOW_KEYS, _merge_window_sums
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        is_on_time = try_subtract("received_ts", "ts").between(
            -SECONDS_PER_DAY, SECONDS_PER_DAY
        ) & is_valid_timestamp(col("ts"))
        on_time_events = filter_valid_ratings(feed, ["movie_id", "ts"]).filter(
            is_on_time
        )
        return deduplicate_events(
            on_time_events.select("event_id", "movie_id", "rating", "ts")
        )

    def start(
        self, feed: DataFrame, until_caught_up: bool = False
    ) -> list[StreamingQuery]:
        late_events = feed.filter(
            col("received_ts") > try_add("ts", lit(SECONDS_PER_DAY))
        )
        late_writer = late_events.writeStream.format("parquet").option(
            "path", self.path("late_events")
        )
        main_queries = super().start(feed, until_caught_up=until_caught_up)
        return [
            *main_queries,
            self.launch(late_writer, "_late_checkpoint", until_caught_up),
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(to_utc_date(col("ts")).alias("day"), "movie_id")
        daily_sums = grouped.agg(count("*").alias("n"), F.sum("rating").alias("total"))
        window_start = explode(
            array(*(date_sub("day", offset) for offset in range(WEEK_DAYS)))
        )
        self.windows.upsert(
            batch_id,
            daily_sums.select(
                window_start.alias("window_start"), "movie_id", "n", "total"
            ),
        )

    def result(self) -> DataFrame:
        ranked = top_k_per_group(
            self.windows.read(), ["window_start"], [desc("n"), "movie_id"], self.k
        )
        return ranked.select(
            "window_start", "place", "movie_id", "n", _mean_rating("n")
        )


def unite_sessions(sessions: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each user's sessions (or single events) that are at most ``gap`` seconds apart.

    Rows are pre-aggregated into time buckets no wider than the gap, since rows that start in the same
    bucket always share a session. The per-user sort therefore scales with time span, not event count.
    """
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_events").alias("n_events"),
        F.sum("total").alias("total"),
    ]
    time_bucket = shiftright("start_ts", max(gap.bit_length() - 1, 0))
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("user_id", time_bucket)
        .agg(*agg_exprs)
        .withColumn("after_break", col("start_ts") > try_add(prev_max_end_ts, lit(gap)))
        .withColumn("session", count_if("after_break").over(user_window))
        .groupBy("user_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


class RatingSessions(StreamJob):
    """Groups each user's rating events into sessions.

    An event can arrive arbitrarily late and bridge two sessions. Spark's session windows would have to
    drop it or re-emit every session, so sessions are merged in the stored table instead.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, output)
        schema = "user_id bigint, start_ts bigint, end_ts bigint, n_events bigint, total double"
        self.sessions = UpsertTable(
            spark,
            self.path("sessions"),
            schema,
            ["user_id"],
            partial(unite_sessions, gap=gap),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return deduplicate_events(
            filter_valid_ratings(feed, ["user_id", "ts"]).select(
                "event_id", "user_id", "rating", "ts"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        single_event_sessions = batch_df.selectExpr(
            "user_id",
            "ts AS start_ts",
            "ts AS end_ts",
            "1 AS n_events",
            "rating AS total",
        )
        self.sessions.upsert(batch_id, single_event_sessions)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id", "start_ts", "end_ts", "n_events", _mean_rating("n_events")
        )
