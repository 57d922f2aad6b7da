"""Serving for a model that is retrained once per period, with predictions independent of processing time."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
)

from halfstar.functions.dates import SECONDS_PER_WEEK
from halfstar.functions.numbers import double
from halfstar.model.biases import Penalties
from halfstar.model.registry import ModelRegistry
from halfstar.model.series import (
    VERSIONS_PER_SERIES,
    TrainingSeries,
    with_first_version,
)
from halfstar.operators.cleaning import PAIR, RATING_COLUMNS, filter_valid_ratings
from halfstar.operators.joins import stack
from halfstar.sources.batches import AppendTable, OverwriteTable
from halfstar.sources.scratch import scope
from halfstar.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA
from halfstar.streaming.job import StreamJob

# 2021-01-01 00:00:00 UTC, when the live feed begins.
FEED_START_TS = 1_609_459_200

_REQUEST_COLUMNS = ("request_id", *PAIR, "ts", "version")


class VersionedScoring(StreamJob):
    """Scores each request with the model version for the period in which the request was delivered.

    Periods of ``period`` seconds are numbered from 0 at ``start_ts``, and earlier timestamps fall in period 0.
    Version 0 is trained on ``history``; each later version adds all feed rows delivered before its period.
    A request stays pending until the feed reaches its period, since only then is the training data complete.
    Each version is trained on first use and saved atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        movies: DataFrame,
        start_ts: int = FEED_START_TS,
        period: int = SECONDS_PER_WEEK,
        penalties: Penalties = Penalties(),
    ):
        if period < 1:
            raise ValueError("a period must last at least a second")
        super().__init__(spark, output)
        self.insist_on(start_ts=start_ts, period=period, penalties=asdict(penalties))
        self.history = history.select(*RATING_COLUMNS)
        self.movies = movies
        self.start_ts = start_ts
        self.period = period
        self.penalties = penalties
        self.models = ModelRegistry(spark, self.path("models"))
        self.feed = AppendTable(
            spark, self.path("feed"), f"{RATINGS_SCHEMA}, period bigint"
        )
        self.feed_period = OverwriteTable(
            spark, self.path("feed_period"), "period bigint"
        )
        # Each step commits its predictions and pending requests in one write, so a failure leaves them consistent.
        # Micro-batches use even step numbers, leaving the odd ones for ``finish``.
        predictions_schema = (
            f"{REQUESTS_SCHEMA}, version bigint, train_rows bigint, pred double"
        )
        self.steps = AppendTable(spark, self.path("predictions"), predictions_schema)

    def transform(self, requests: DataFrame, deliveries: DataFrame) -> DataFrame:
        versioned_requests = requests.withColumn("version", self._period()).select(
            *_REQUEST_COLUMNS
        )
        return stack(
            versioned_requests,
            deliveries.select(*RATING_COLUMNS, self._period().alias("period")),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.steps.batches.has(2 * batch_id):
            return
        self.feed.append(
            batch_id, filter_valid_ratings(batch_df).select(*RATING_COLUMNS, "period")
        )
        periods = batch_df.select("period").union(self.feed_period.read())
        self.feed_period.replace(
            batch_id, periods.agg(coalesce(F.max("period"), lit(0)).alias("period"))
        )
        requests = (
            batch_df.filter(isnotnull("version"))
            .select(*_REQUEST_COLUMNS)
            .union(self.waiting())
        )
        self._answer(
            2 * batch_id,
            requests,
            col("version") <= self.feed_period.read().first().period,
        )

    def waiting(self) -> DataFrame:
        """Return the pending requests, whose period the feed has not reached yet."""
        step = self.steps.batches.latest()
        step_df = self.steps.read() if step is None else self.steps.read_batch(step)
        return step_df.filter(isnull("train_rows")).select(*_REQUEST_COLUMNS)

    def finish(self) -> DataFrame:
        """Score all pending requests and return the result. Call after the job has stopped and the feed has ended."""
        if not (pending := self.waiting()).isEmpty():
            self._answer(self.steps.batches.next_number(), pending, lit(True))
        return self.result()

    def result(self) -> DataFrame:
        return (
            self.steps.read()
            .filter(isnotnull("train_rows"))
            .select("request_id", "version", "train_rows", "pred")
        )

    def _period(self) -> Column:
        elapsed = greatest("delivered_ts", lit(self.start_ts)) - self.start_ts
        return call_function("div", elapsed, lit(self.period))

    def _answer(self, step: int, requests: DataFrame, is_ready: Column) -> None:
        output_dfs = [
            requests.filter(~is_ready).withColumns(
                {"train_rows": lit(None).cast("long"), "pred": double(None)}
            )
        ]
        versions = sorted(
            version
            for (version,) in requests.filter(is_ready)
            .select("version")
            .distinct()
            .collect()
        )
        missing = [
            version for version in versions if not self.models.versions.has(version)
        ]
        for offset in range(0, len(missing), VERSIONS_PER_SERIES):
            self._fit(missing[offset : offset + VERSIONS_PER_SERIES])
        for version in versions:
            model = self.models.load(version)
            scored = model.predict(requests.filter(col("version") == version))
            output_dfs.append(
                scored.select(
                    *_REQUEST_COLUMNS, lit(model.n).alias("train_rows"), "pred"
                )
            )
        self.steps.append(step, stack(*output_dfs))

    def _fit(self, versions: list[int]) -> None:
        """Train and save the given versions, preparing their ratings once for all of them."""
        feed_ratings = self.feed.read().filter(col("period") < max(versions))
        rating_log = with_first_version(0, self.history).union(
            with_first_version(col("period") + 1, feed_ratings)
        )
        with scope(self.spark):
            series = TrainingSeries(rating_log, dict.fromkeys(versions, self.movies))
            for version in versions:
                self.models.save(
                    series[version].fit(self.penalties, read_once=True), version
                )
