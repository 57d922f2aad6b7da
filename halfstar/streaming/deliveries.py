"""Deduplication of streams whose events can be redelivered at any time, possibly with different values."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, isnull, struct

from halfstar.operators.cleaning import (
    PAIR,
    RATING_COLUMNS,
    invalid_ratings,
    filter_valid_ratings,
)
from halfstar.operators.deliveries import DELIVERY_ORDER
from halfstar.operators.joins import stack
from halfstar.runtime import run_concurrently, register_pickle_by_value
from halfstar.sources.batches import AppendTable, UpsertTable
from halfstar.sources.scratch import store
from halfstar.sources.tables import FEED_DELIVERIES_SCHEMA, RATINGS_SCHEMA
from halfstar.streaming.job import StreamJob

register_pickle_by_value(__name__)


def _deduplicate_deliveries(
    deliveries: pa.RecordBatch | pa.Table,
) -> pa.RecordBatch | pa.Table:
    sorted_deliveries = deliveries.sort_by(
        [(name, "ascending") for name in DELIVERY_ORDER]
    )
    return sorted_deliveries.take(
        np.unique(sorted_deliveries["event_id"], return_index=True)[1]
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield from _deduplicate_deliveries(
            pa.Table.from_batches(partition_batches)
        ).to_batches(max(map(len, partition_batches)))


def stream_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep only the first delivery of each event, with no time limit on duplicates.

    ``dropDuplicates`` keeps whichever row it sees first, so each micro-batch is deduplicated by delivery
    order beforehand: within each Arrow batch, to reduce skew from hot keys, and then across partitions.
    """
    locally_deduplicated = deliveries.mapInArrow(
        partial(map, _deduplicate_deliveries), deliveries.schema
    )
    return (
        locally_deduplicated.repartition("event_id")
        .mapInArrow(_deduplicate_partition, deliveries.schema)
        .dropDuplicates(["event_id"])
    )


def _latest_event_per_pair(events: DataFrame) -> DataFrame:
    # Bitwise NOT breaks ties in favor of the smallest event ID and, unlike negation, cannot overflow.
    latest = F.max(
        struct("ts", "rating", bitwise_not("event_id"), "event_id", "delivered_ts")
    ).alias("latest")
    count_cols = ("n_events", "n_copies")
    pairs = events.groupBy(*PAIR).agg(
        latest, *(F.sum(name).alias(name) for name in count_cols)
    )
    return pairs.select(
        *PAIR,
        "latest.rating",
        "latest.ts",
        "latest.event_id",
        "latest.delivered_ts",
        *count_cols,
    )


class DeliveredRatings(StreamJob):
    """Maintains the latest rating for each user and movie, with counts of events and duplicate deliveries.

    An event takes its values from its first delivery. These are kept in the state store, so a duplicate is
    attributed to the original user and movie regardless of its own values, without a table lookup.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{RATINGS_SCHEMA}, event_id bigint, delivered_ts bigint, n_events bigint, n_copies bigint"
        self.ratings = UpsertTable(
            spark, self.path("ratings"), schema, PAIR, _latest_event_per_pair
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), f"{FEED_DELIVERIES_SCHEMA}, reason string"
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        """Emit the running aggregate for each event in the micro-batch, plus an ID-only row per delivery."""
        first_delivery = F.min(
            struct(*DELIVERY_ORDER, *RATING_COLUMNS, "received_ts")
        ).alias("first")
        event_aggregates = deliveries.groupBy("event_id").agg(
            first_delivery, count("*").alias("n_ever")
        )
        return stack(event_aggregates, deliveries.select("event_id"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_delivery_count = count_if(isnull("n_ever"))
        is_new = (F.max("n_ever") == batch_delivery_count).cast("long")
        changes = batch_df.groupBy("event_id").agg(
            F.max("first").alias("first"),
            is_new.alias("n_events"),
            (batch_delivery_count - is_new).alias("n_copies"),
        )
        events = store(changes.select("event_id", "first.*", "n_events", "n_copies"))
        new_events = events.filter(col("n_events") > 0).drop("n_events", "n_copies")
        run_concurrently(
            self.spark,
            lambda: self.ratings.upsert(batch_id, filter_valid_ratings(events)),
            lambda: self.quarantine.append(batch_id, invalid_ratings(new_events)),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()
