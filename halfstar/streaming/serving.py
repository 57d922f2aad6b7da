"""Streaming jobs for scoring requests with a stored model, monitoring it, and retraining it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftright,
    try_add,
    try_subtract,
)

from halfstar.functions.dates import SECONDS_PER_DAY, is_valid_timestamp, to_utc_date
from halfstar.functions.numbers import half_stars, rmse_from_sums
from halfstar.model.biases import Penalties
from halfstar.model.evaluation import TARGET_RMSE, error
from halfstar.model.registry import ModelRegistry
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import (
    PAIR,
    RATING_COLUMNS,
    latest_per_pair,
    filter_valid_ratings,
)
from halfstar.operators.joins import null_safe_lookup_join, stack
from halfstar.sources.batches import AppendTable, OverwriteTable, UpsertTable
from halfstar.sources.scratch import store
from halfstar.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA, create_small_table
from halfstar.streaming.inbox import (
    Inbox,
    process_all_available,
    publish_batches,
    running,
)
from halfstar.streaming.job import StreamJob, deduplicate_events

_PREDICTIONS_SCHEMA = "request_id bigint, pred double, prediction double, known_user boolean, known_movie boolean, model_version int"
_OUTCOMES_SCHEMA = (
    "request_id bigint, event_id bigint, rating double, wait_seconds bigint"
)


class RequestScoring(StreamJob):
    """Scores each request with the latest model version available when its micro-batch starts."""

    def __init__(self, spark: SparkSession, output: str, model_dir: str):
        super().__init__(spark, output)
        self.models = ModelRegistry(spark, model_dir)
        self.predictions = AppendTable(
            spark, self.path("predictions"), _PREDICTIONS_SCHEMA
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return requests

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.models.latest_version()
        scored = self.models.load(version).predict(batch_df)
        predictions = scored.select(
            "request_id",
            "pred",
            half_stars(col("pred")).alias("prediction"),
            isnotnull("user_n").alias("known_user"),
            isnotnull("movie_n").alias("known_movie"),
            lit(version).alias("model_version"),
        )
        self.predictions.append(batch_id, predictions)

    def result(self) -> DataFrame:
        return self.predictions.read()


def _sum_by_day(sums: DataFrame) -> DataFrame:
    return sums.groupBy("rating_day").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_late", "squares"))
    )


class DailyErrors(StreamJob):
    """Tracks the stored model's RMSE on live ratings per UTC day. Late events count towards their event date."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_dir: str,
        target: float = TARGET_RMSE,
    ):
        super().__init__(spark, output)
        self.target = target
        self.models = ModelRegistry(spark, model_dir)
        schema = "rating_day date, n bigint, n_late bigint, squares double"
        self.days = UpsertTable(
            spark, self.path("days"), schema, ["rating_day"], _sum_by_day
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return deduplicate_events(
            filter_valid_ratings(feed).filter(is_valid_timestamp(col("ts")))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = self.models.load().predict(batch_df)
        errors = scored.select(
            to_utc_date(col("ts")).alias("rating_day"),
            lit(1).alias("n"),
            (col("received_ts") > col("ts") + SECONDS_PER_DAY)
            .cast("int")
            .alias("n_late"),
            (error() * error()).alias("squares"),
        )
        self.days.upsert(batch_id, errors)

    def result(self) -> DataFrame:
        daily_metrics = self.days.read().withColumn(
            "rmse", rmse_from_sums(col("squares"), col("n"))
        )
        return daily_metrics.drop("squares").withColumn(
            "meets_target", col("rmse") < self.target
        )


def _merge_outcomes(outcomes: DataFrame) -> DataFrame:
    """Drop a request's placeholder row (null ``event_id``) once the request has a matching event."""
    matched = outcomes.filter(isnotnull("event_id"))
    matched_ids = matched.select("request_id").distinct()
    unmatched = outcomes.filter(isnull("event_id")).join(
        matched_ids, "request_id", "left_anti"
    )
    return matched.unionByName(unmatched)


def _split_requests_and_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    requests = df.filter(isnull("event_id")).select("request_id", *PAIR, "ts")
    return requests, df.filter(isnotnull("event_id")).select(
        "event_id", *RATING_COLUMNS
    )


class RequestOutcomes(StreamJob):
    """Joins each request to the ratings for the same user and movie that follow within ``wait`` seconds.

    Either side can arrive arbitrarily late, so a stream-stream outer join could never finalize a request
    as unmatched. Instead, every request is written immediately as unmatched, and a match replaces that row.
    Both sides are persisted as tables. Each micro-batch reads only the time range it can match, so Parquet
    statistics let the scan skip the rest, and skewed user-movie pairs are salted like any other hot key.
    """

    def __init__(self, spark: SparkSession, output: str, wait: int = SECONDS_PER_DAY):
        super().__init__(spark, output)
        self.wait = wait
        self.outcomes = UpsertTable(
            spark,
            self.path("outcomes"),
            _OUTCOMES_SCHEMA,
            ["request_id"],
            _merge_outcomes,
        )
        self.requests = AppendTable(spark, self.path("requests"), REQUESTS_SCHEMA)
        self.events = AppendTable(
            spark, self.path("events"), f"event_id bigint, {RATINGS_SCHEMA}"
        )

    def transform(self, requests: DataFrame, feed: DataFrame) -> DataFrame:
        return stack(
            requests,
            deduplicate_events(
                filter_valid_ratings(feed, [*PAIR, "ts"]).drop("received_ts")
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requests, events = _split_requests_and_events(batch_df)
        self.requests.append(batch_id, requests.dropna())
        self.events.append(batch_id, events)
        self.outcomes.upsert(
            batch_id,
            store(
                stack(self.matches(batch_df, batch_id), requests.select("request_id"))
            ),
        )

    def matches(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new matches: the batch's requests joined to all stored events, and its events to earlier requests."""
        requests, events = _split_requests_and_events(batch_df)
        min_ts, max_ts = (
            ts or 0 for ts in batch_df.agg(F.min("ts"), F.max("ts")).first()
        )
        in_range = col("ts").between(
            max(min_ts - self.wait, -(2**63)), min(max_ts + self.wait, 2**63 - 1)
        )
        join_keys = [*PAIR, "period"]
        candidates = stack(
            null_safe_lookup_join(
                self._rated(self.events.read().filter(in_range)),
                self._asked(requests),
                join_keys,
                "inner",
            ),
            null_safe_lookup_join(
                self._asked(self.requests.read(batch_id).filter(in_range)),
                self._rated(events),
                join_keys,
                "inner",
            ),
        )
        wait_times = candidates.select(
            "request_id",
            "event_id",
            "rating",
            try_subtract("ts", "asked_ts").alias("wait_seconds"),
        )
        return wait_times.filter(col("wait_seconds").between(0, self.wait))

    def _rated(self, events: DataFrame) -> DataFrame:
        """Add a ``period`` time bucket wider than ``wait``, so a hot key's rows join only to rows close in time."""
        return events.withColumn("period", shiftright("ts", self.wait.bit_length()))

    def _asked(self, requests: DataFrame) -> DataFrame:
        periods = explode(array("period", try_add("period", lit(1)))).alias("period")
        return self._rated(requests).select(
            "request_id", *PAIR, col("ts").alias("asked_ts"), periods
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()


class Retraining(StreamJob):
    """Upserts every micro-batch into the training ratings and saves a retrained model once per period.

    Retraining is triggered when the feed's ``received_ts`` has advanced by ``refit_seconds`` since the last fit.
    Version 0 is trained on the history only, and version ``n`` includes the first ``n`` micro-batches.
    This job must be the only writer to the model directory. A ``RequestScoring`` job that reads the
    directory picks up each new version without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_dir: str,
        movies: DataFrame,
        penalties: Penalties = Penalties(),
        refit_seconds: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, output)
        self.movies = movies
        self.penalties = penalties
        self.refit_seconds = refit_seconds
        self.models = ModelRegistry(spark, model_dir)
        self.ratings = UpsertTable(
            spark, self.path("ratings"), RATINGS_SCHEMA, PAIR, latest_per_pair
        )
        self.period_start = OverwriteTable(
            spark, self.path("period_start"), "received_ts bigint"
        )

    def begin_with(self, history: DataFrame) -> None:
        """Save the rating history and the initial model, unless a previous run already did."""
        self.ratings.upsert(0, filter_valid_ratings(history))
        self._refit(version=0)

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_valid_ratings(feed).select(*RATING_COLUMNS, "received_ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.upsert(batch_id + 1, batch_df.drop("received_ts"))
        min_ts, max_ts = batch_df.agg(
            F.min("received_ts"), F.max("received_ts")
        ).first()
        if min_ts is None:
            return
        if self.period_start.versions.latest() is None:
            self._start_period(0, min_ts)
        if max_ts - self.period_start.read().first().received_ts >= self.refit_seconds:
            self._refit(batch_id + 1)
            self._start_period(batch_id + 1, max_ts)

    def result(self) -> DataFrame:
        return self.models.load().estimates()

    def _start_period(self, version: int, received_ts: int) -> None:
        self.period_start.replace(
            version,
            create_small_table(self.spark, [(received_ts,)], self.period_start.schema),
        )

    def _refit(self, version: int) -> None:
        if not self.models.versions.has(version):
            self.models.save(
                TrainingSet(store(self.ratings.read()), self.movies).fit(
                    self.penalties
                ),
                version,
            )


def replay_with_retraining(
    scoring: RequestScoring,
    retraining: Retraining,
    requests: Sequence[DataFrame],
    feed: Sequence[DataFrame],
) -> DataFrame:
    """Replay recorded inputs, split into the same periods, through both jobs and return the predictions.

    Each period's requests are scored before its ratings are published, so no future data leaks into a prediction.
    """
    request_inbox = Inbox.like(requests[0])
    feed_inbox = Inbox.like(feed[0])
    with (
        running(scoring.start(request_inbox.stream())) as scoring_queries,
        running(retraining.start(feed_inbox.stream())) as retraining_queries,
    ):
        for request_batch, feed_batch in zip(requests, feed, strict=True):
            publish_batches((request_inbox, request_batch))
            process_all_available(scoring_queries)
            publish_batches((feed_inbox, feed_batch))
            process_all_available(retraining_queries)
    return scoring.result()
