"""Parquet tables with idempotent batch writes. Each batch ID is applied at most once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime import fits_broadcast
from halfstar.sources import files
from halfstar.sources.outputs import NumberedFolders
from halfstar.sources.tables import create_small_table

Transform = Callable[[DataFrame], DataFrame]

# Compact pending batches into the base once they reach this fraction of its size, or this count.
_COMPACTION_RATIO = 0.5
_COMPACTION_MAX_BATCHES = 200


def _read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_small_table(spark, [], schema)
    )


class AppendTable:
    """An append-only table with one subfolder per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.batches = NumberedFolders(spark, path, "batch")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, unless it is already committed."""
        self.batches.write(batch_id, rows)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return _read_parquet_folders(
            self.spark,
            [self.batches.folder(n) for n in self.batches.numbers() if n < before],
            self.schema,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return _read_parquet_folders(
            self.spark, [self.batches.folder(batch_id)], self.schema
        )


class OverwriteTable:
    """A versioned table that each batch overwrites. The previous version is retained for in-flight readers."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.versions = NumberedFolders(spark, path, "version")

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with these rows, unless the batch is already committed."""
        self.versions.write(batch_id, rows)
        self.versions.expire(self.versions.numbers()[:-2])

    def read(self) -> DataFrame:
        """Read the latest version."""
        return _read_parquet_folders(
            self.spark,
            [self.versions.folder(n) for n in self.versions.numbers()[-1:]],
            self.schema,
        )


class UpsertTable:
    """A merge-on-read table in which later batches replace or aggregate into existing rows.

    ``merge`` combines rows with the same non-null ``keys``, and its result must not depend on how they
    were batched. Write cost is proportional to batch size: each batch is stored as a delta and merged
    at read time. Deltas are compacted into a new base once they are large relative to the current one.
    Compaction expires the data superseded by the previous base, except for the initial base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Transform,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.merge = merge
        self.bases = NumberedFolders(spark, path, "base")
        self.batches = NumberedFolders(spark, path, "batch")

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, or None if there is none."""
        return max(self.bases.numbers() + self.batches.numbers(), default=None)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert the next batch. Skip batches that were already applied, and raise on a gap in batch IDs."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            self.bases.write(batch_id, self.merge(rows))
            return
        if batch_id <= last_batch_id:
            return
        if batch_id > last_batch_id + 1:
            raise ValueError(
                f"batch {batch_id} cannot be applied before batch {last_batch_id + 1}"
            )
        self.batches.write(batch_id, self.merge(rows))
        base_size, *delta_sizes = (
            files.extent(self.spark, folder)["bytes"] for folder in self._live_folders()
        )
        if (
            sum(delta_sizes) >= _COMPACTION_RATIO * base_size
            or len(delta_sizes) >= _COMPACTION_MAX_BATCHES
        ):
            self.bases.write(batch_id, self.read())
            *old_base_ids, previous_base_id, _ = self.bases.numbers()
            self.bases.expire(old_base_ids[1:])
            self.batches.expire(
                n for n in self.batches.numbers() if n <= previous_base_id
            )

    def read(self) -> DataFrame:
        """Read the current snapshot. While the deltas are small, only rows with updated keys are shuffled."""
        folders = self._live_folders()
        base_df = _read_parquet_folders(self.spark, folders[:1], self.schema)
        if len(folders) <= 1:
            return base_df
        delta_df = _read_parquet_folders(self.spark, folders[1:], self.schema)
        delta_keys_df = delta_df.select(self.keys)
        if fits_broadcast(base_df) or not fits_broadcast(delta_keys_df):
            return self.merge(base_df.unionByName(delta_df)).select(base_df.columns)
        return (
            base_df.join(delta_keys_df, self.keys, "left_anti")
            .unionByName(self.read_keys(delta_keys_df))
            .select(base_df.columns)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``."""
        rows = _read_parquet_folders(self.spark, self._live_folders(), self.schema)
        return self.merge(rows.join(keys_df, self.keys, "left_semi"))

    def read_first(self) -> DataFrame:
        """Read the table's initial snapshot."""
        return _read_parquet_folders(
            self.spark,
            [self.bases.folder(n) for n in self.bases.numbers()[:1]],
            self.schema,
        )

    def _live_folders(self) -> list[str]:
        base_id = self.bases.latest()
        if base_id is None:
            return []
        return [
            self.bases.folder(base_id),
            *(self.batches.folder(n) for n in self.batches.numbers() if n > base_id),
        ]
