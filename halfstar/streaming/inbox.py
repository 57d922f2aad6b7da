"""Directory-based stream sources and helpers for replaying stored input through a streaming job."""

import contextlib
from collections.abc import Iterator, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from halfstar.runtime import micro_batch_bytes, estimate_num_tasks
from halfstar.sources import files, scratch
from halfstar.sources.outputs import NumberedFolders, publishing
from halfstar.streaming.job import StreamJob, starting_with


class Inbox:
    """A landing directory for Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, directory: str, schema: str | StructType):
        self.spark = spark
        self.folder = directory
        self.schema = schema
        files.make_folder(spark, directory)

    @classmethod
    def like(cls, df: DataFrame) -> "Inbox":
        """Create an empty inbox in the shared scratch directory with the same schema as ``df``."""
        return cls(
            df.sparkSession, scratch.new_scratch_path(df.sparkSession), df.schema
        )

    def stream(self, paced: bool = True) -> DataFrame:
        """Read existing and newly arriving files as a stream, oldest file first.

        If ``paced`` is true, a backlog is processed in micro-batches sized for the session's parallelism.
        Otherwise each micro-batch reads all available files, so a delivery is never split across batches.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if paced:
            reader = reader.option("maxBytesPerTrigger", micro_batch_bytes(self.spark))
        return reader.parquet(self.folder)

    def next_delivery(self) -> str:
        """Return the subdirectory path for the next delivery."""
        delivery_dirs = NumberedFolders(self.spark, self.folder, "delivery")
        return delivery_dirs.folder(delivery_dirs.next_number())


def publish_batches(*deliveries: tuple[Inbox, DataFrame]) -> None:
    """Write each DataFrame to its inbox, publishing the files only after all writes have finished."""
    with contextlib.ExitStack() as exit_stack:
        for inbox, df in deliveries:
            df.write.parquet(
                exit_stack.enter_context(publishing(inbox.spark, inbox.next_delivery()))
            )


@contextlib.contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Yield the queries and stop them when the context exits."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries have processed all available input."""
    for query in queries:
        query.processAllAvailable()


def replay(job: StreamJob, *inputs: Sequence[DataFrame]) -> DataFrame:
    """Run a job on stored input, given as one list of batches per input stream, and return its result."""
    inboxes = [Inbox.like(batches[0]) for batches in inputs]
    # The input is known up front, so create only as many state store partitions as its size requires.
    num_partitions = max(estimate_num_tasks(batches[0]) for batches in inputs)
    with starting_with(
        job.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        queries = job.start(*(inbox.stream(paced=False) for inbox in inboxes))
    with running(queries):
        for batches in zip_longest(*inputs):
            publish_batches(
                *((inbox, df) for inbox, df in zip(inboxes, batches) if df is not None)
            )
            process_all_available(queries)
    return job.result()
