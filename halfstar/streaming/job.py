"""Base class and shared helpers for streaming jobs.

After a restart, Spark retries an unfinished micro-batch with the same batch ID, and table writes are
idempotent per batch ID. Together these provide exactly-once semantics.
"""

import contextlib
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.sources import files, scratch
from halfstar.sources.outputs import OutputFolder

ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# Defaults that the session config can override. Jobs that accept arbitrarily late events retain every
# event ID, so state is stored on disk. No-data micro-batches are only useful for jobs with timers.
_STREAM_DEFAULTS = ROCKSDB_CONF | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_settings_lock = threading.RLock()


@contextlib.contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Queries started in the block keep their own copy of it."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def deduplicate_within_batches(feed: DataFrame) -> DataFrame:
    """Deduplicate events within each Arrow batch to reduce shuffle skew from heavily duplicated IDs."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id`` across the entire stream, without a watermark."""
    return deduplicate_within_batches(feed).dropDuplicates(["event_id"])


class StreamJob(ABC):
    """Base class for jobs that transform a stream, write each micro-batch to tables and expose the current result."""

    output_mode: ClassVar[str] = "append"
    # Spark settings that the job requires. These take precedence over the session config.
    required_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformation, whose state is managed by Spark."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch. The job does not need to be running."""

    def start(
        self, *streams: DataFrame, until_caught_up: bool = False
    ) -> list[StreamingQuery]:
        """Start the job or resume from its checkpoint. With ``until_caught_up``, stop once available input is processed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so that Spark commits its state exactly once, however often the job reads it.
            with scratch.scope(self.spark):
                self.apply(scratch.store(batch_df, self.spark), batch_id)

        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return [self.launch(writer, "_checkpoint", until_caught_up)]

    def launch(
        self, writer: DataStreamWriter, checkpoint_name: str, until_caught_up: bool
    ) -> StreamingQuery:
        """Start a single query with its checkpoint in the job's output directory."""
        if until_caught_up:
            writer = writer.trigger(availableNow=True)
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STREAM_DEFAULTS.items()
        }
        with starting_with(self.spark, {**settings, **self.required_settings}):
            return writer.option(
                "checkpointLocation", self.path(checkpoint_name)
            ).start()

    def insist_on(self, **settings: Any) -> None:
        """Record the settings that the job's state depends on, and fail if the output was created with different ones."""
        OutputFolder(self.spark, self.output, **settings)

    def path(self, name: str) -> str:
        """Return the path of a table or checkpoint in the job's output directory."""
        return files.join(self.output, name)
