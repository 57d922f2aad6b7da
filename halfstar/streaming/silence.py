"""Streaming detection of users who become inactive, and of their return.

No event signals inactivity, so it is detected with event-time timers, which Spark fires when the
watermark passes them. Timers and state are checkpointed. Every call from Python to the state store
is a round trip, so users are hashed into cohorts that share one state value and one timer. A micro-batch
makes a few calls per cohort that has new rows or an expired timer, regardless of the cohort's size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import BinaryType, StructType

from halfstar.functions.dates import MAX_EPOCH_SECONDS, SECONDS_PER_WEEK
from halfstar.operators.cleaning import PAIR, filter_valid_ratings
from halfstar.operators.deliveries import DELIVERY_ORDER
from halfstar.runtime import register_pickle_by_value
from halfstar.sources.batches import UpsertTable
from halfstar.sources.tables import FEED_DELIVERIES_SCHEMA, create_small_table
from halfstar.streaming.deliveries import stream_first_deliveries
from halfstar.streaming.inbox import Inbox, publish_batches
from halfstar.streaming.job import ROCKSDB_CONF, StreamJob

register_pickle_by_value(__name__)

NUM_COHORTS = 512

_ACTIVE_INTERVALS_SCHEMA = (
    "user_id bigint, first_ts bigint, last_ts bigint, n_events bigint"
)
_INACTIVITY_SCHEMA = (
    "user_id bigint, last_active_ts bigint, n_events bigint, returned_ts bigint"
)
_INACTIVITY_KEYS = ("user_id", "last_active_ts")
# "watched" stays true until the user's current inactivity period has been reported.
_ACTIVITY_DTYPE = np.dtype(
    [("user_id", "<i8"), ("last_ts", "<i8"), ("n_events", "<i8"), ("watched", "?")]
)


def _aggregate_batch_intervals(events: pa.RecordBatch, gap: int) -> pa.RecordBatch:
    bucketed = pa.table(events).append_column(
        "slot", pa.array(events["delivered_ts"].to_numpy() // (gap + 1))
    )
    agg_aliases = {"min": "first_ts", "max": "last_ts", "count": "n_events"}
    intervals = bucketed.group_by(["user_id", "slot"], use_threads=False).aggregate(
        [("delivered_ts", agg) for agg in agg_aliases]
    )
    columns = {"user_id": "user_id"} | {
        name: f"delivered_ts_{agg}" for agg, name in agg_aliases.items()
    }
    return pa.record_batch(
        {name: intervals[source].combine_chunks() for name, source in columns.items()}
    )


def aggregate_active_intervals(events: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each Arrow batch by user and time bucket into ``first_ts``, ``last_ts`` and ``n_events``.

    A bucket is too short to contain an inactivity period, so none is missed, and hot users shuffle few rows.
    """
    aggregate_batches = partial(map, partial(_aggregate_batch_intervals, gap=gap))
    return events.select("user_id", "delivered_ts").mapInArrow(
        aggregate_batches, _ACTIVE_INTERVALS_SCHEMA
    )


def _emit_inactivity_reports(
    users: np.ndarray, returned_ts: np.ndarray | None
) -> Iterator[pd.DataFrame]:
    if len(users):
        columns = {
            "user_id": users["user_id"],
            "last_active_ts": users["last_ts"],
            "n_events": users["n_events"],
        }
        yield pd.DataFrame(columns | {"returned_ts": returned_ts})


class InactivityProcessor(StatefulProcessor):
    """Tracks each user's last activity and event count, with one timer per cohort for the earliest timeout."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._activity = handle.getValueState(
            "activity", StructType().add("users", BinaryType())
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        """Emit the inactivity periods ended by the new active intervals, whether or not their timer has fired."""
        intervals = pd.concat(rows).sort_values("first_ts")
        state = self._users()
        if state["watched"].any():
            self._timers.deleteTimer(self._next_alarm(state))
        updates = np.ones(len(intervals), _ACTIVITY_DTYPE)
        for name in ("user_id", "last_ts", "n_events"):
            updates[name] = intervals[name]
        # Per user, put the stored state before the new intervals in time order, then compute the running state.
        timeline = np.concatenate([state, updates])
        order = np.argsort(timeline["user_id"], kind="stable")
        timeline = timeline[order]
        start_times = np.concatenate([state["last_ts"], intervals["first_ts"]])[order]
        by_user = pd.DataFrame(timeline).groupby("user_id", sort=False)
        timeline["last_ts"], timeline["n_events"] = (
            by_user["last_ts"].cummax(),
            by_user["n_events"].cumsum(),
        )

        previous = timeline[:-1]
        returned_ts = start_times[1:]
        is_same_user = previous["user_id"] == timeline["user_id"][1:]
        # The difference between two timestamps can overflow int64 but always fits in uint64.
        idle_seconds = (
            np.maximum(returned_ts, previous["last_ts"]) - previous["last_ts"]
        ).view(np.uint64)
        has_returned = is_same_user & (idle_seconds > self.gap)
        self._keep(timeline[np.append(~is_same_user, True)])
        return _emit_inactivity_reports(
            previous[has_returned], returned_ts[has_returned]
        )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        """Emit a report for each user whose inactivity has newly exceeded the gap."""
        users = self._users()
        is_expired = users["watched"] & (
            self._alarms(users) <= timerValues.getCurrentWatermarkInMs()
        )
        users["watched"] &= ~is_expired
        self._keep(users)
        return _emit_inactivity_reports(users[is_expired], None)

    def _users(self) -> np.ndarray:
        (serialized,) = self._activity.get() or (b"",)
        return np.frombuffer(serialized, _ACTIVITY_DTYPE).copy()

    def _keep(self, users: np.ndarray) -> None:
        self._activity.update((users.tobytes(),))
        if users["watched"].any():
            self._timers.registerTimer(self._next_alarm(users))

    def _next_alarm(self, users: np.ndarray) -> int:
        return int(self._alarms(users[users["watched"]]).min())

    def _alarms(self, users: np.ndarray) -> np.ndarray:
        """Return each user's expiry time: the first epoch millisecond after the gap has elapsed."""
        return (
            1000
            * (
                np.clip(users["last_ts"], -self.gap, MAX_EPOCH_SECONDS - self.gap)
                + self.gap
            )
            + 1
        )


def _merge_inactivity_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_INACTIVITY_KEYS).agg(
        *(F.max(name).alias(name) for name in ("n_events", "returned_ts"))
    )


class InactiveUsers(StreamJob):
    """Records each period of more than ``gap`` seconds in which a user rates nothing, and when they return.

    Each record has the user's ``last_active_ts``, their cumulative ``n_events``, and ``returned_ts``, which is
    null while they remain inactive. Activity is the first delivery of a valid event. The watermark is the
    maximum ``delivered_ts`` of any row, clamped to the years 1970 to 9999; processing time does not advance it.
    Files should arrive in delivery order. A late event is still counted, but does not retract a stored record.
    ``cohorts`` affects only the state layout. A cohort's state takes 25 bytes per user and is rewritten in full.
    """

    output_mode = "update"
    # Timers require RocksDB. Those that expire in one batch fire in the next, which may be a no-data batch.
    required_settings = ROCKSDB_CONF | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: int = SECONDS_PER_WEEK,
        cohorts: int = NUM_COHORTS,
    ):
        if gap < 0:
            raise ValueError("the gap must not be negative")
        if cohorts < 1:
            raise ValueError("there must be at least one cohort")
        super().__init__(spark, output)
        self.insist_on(gap=gap, cohorts=cohorts)
        self.gap, self.cohorts = gap, cohorts
        self.silences = UpsertTable(
            spark,
            self.path("silences"),
            _INACTIVITY_SCHEMA,
            _INACTIVITY_KEYS,
            _merge_inactivity_reports,
        )
        self._wake_ups = Inbox(
            spark, self.path("_wake_ups/files"), FEED_DELIVERIES_SCHEMA
        )

    def start(
        self, deliveries: DataFrame, until_caught_up: bool = False
    ) -> list[StreamingQuery]:
        # After a restart, Spark fires already expired timers only when a new file arrives, so publish an empty one.
        if self.silences.last_batch() is not None:
            publish_batches(
                (
                    self._wake_ups,
                    create_small_table(self.spark, [], FEED_DELIVERIES_SCHEMA),
                )
            )
        trigger_stream = self._wake_ups.stream()
        return super().start(
            deliveries.select(trigger_stream.columns).union(trigger_stream),
            until_caught_up=until_caught_up,
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        event_time = timestamp_seconds(
            least(greatest("delivered_ts", lit(0)), lit(MAX_EPOCH_SECONDS))
        )
        # The event-time column is dropped below, so the watermark drives timers without discarding late rows.
        watermarked = deliveries.withColumn("clock", event_time).withWatermark(
            "clock", "0 seconds"
        )
        events = filter_valid_ratings(
            stream_first_deliveries(
                watermarked.select("event_id", *DELIVERY_ORDER, *PAIR, "rating")
            )
        )
        cohort = pmod(xxhash64("user_id"), lit(self.cohorts))
        by_cohort = (
            aggregate_active_intervals(events, self.gap)
            .withColumn("cohort", cohort)
            .groupBy("cohort")
        )
        return by_cohort.transformWithStateInPandas(
            InactivityProcessor(self.gap),
            _INACTIVITY_SCHEMA,
            self.output_mode,
            "EventTime",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silences.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.silences.read()
