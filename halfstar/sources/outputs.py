"""Atomic writes for job outputs.

Each output is written to a hidden staging path and committed by renaming it, so readers never see a
partial table and nothing is ever overwritten. Like Spark's streaming checkpoints, this requires a
file system with atomic renames.
"""

import contextlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime import run_concurrently
from halfstar.sources import files


@contextlib.contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` on success and deleted on error."""
    parent = files.resolve_hadoop_path(spark, path)[1].getParent().toString() or "."
    staging_path = files.join(parent, "_drafts", uuid.uuid4().hex)
    try:
        yield staging_path
        files.rename(spark, staging_path, path)
    except Exception:
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically write a Parquet table to a path that must not already exist, and read it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


class OutputFolder:
    """The output tables of one job. A restarted job reuses the tables it has already committed.

    A manifest records the job's input fingerprints and settings. Reopening the folder with different
    ones raises an error, so that stale tables are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: Sequence[str] = (),
        **settings: Any,
    ):
        self.spark = spark
        self.path = path
        manifest_path = files.join(path, "_job.json")
        saved_manifest = (
            files.read_json(spark, manifest_path)
            if files.exists(spark, manifest_path)
            else None
        )

        def get_fingerprint(source: str) -> dict[str, int | None] | None:
            source_deleted = saved_manifest is not None and not files.exists(
                spark, source
            )
            return (
                saved_manifest["inputs"].get(source)
                if source_deleted
                else files.fingerprint(spark, source)
            )

        manifest = {
            "inputs": {source: get_fingerprint(source) for source in map(str, inputs)},
            "settings": settings,
        }
        if saved_manifest is None:
            with publishing(spark, manifest_path) as staging_path:
                files.write_json(spark, staging_path, manifest)
        elif saved_manifest != json.loads(json.dumps(manifest)):
            raise ValueError(
                f"{path} holds the output of other inputs or settings; name a new folder"
            )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, calling ``build`` and writing the result only if it is not committed yet."""
        path = files.join(self.path, name)
        if files.exists(self.spark, path):
            return self.spark.read.parquet(path)
        return publish(build(), path)

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Call ``table`` concurrently for several independent tables."""
        actions = [partial(self.table, name, build) for name, build in builders.items()]
        return dict(zip(builders, run_concurrently(self.spark, *actions)))


class NumberedFolders:
    """Subfolders named ``<prefix>-<number>`` that store log batches or table versions."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self.spark = spark
        self.path = path
        self.prefix = f"{prefix}-"
        self._written: set[int] = set()

    def numbers(self) -> list[int]:
        """Return the numbers of the committed subfolders in ascending order."""
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(self.prefix))
            for name in names
            if name.startswith(self.prefix)
        )

    def latest(self) -> int | None:
        """Return the highest committed number, or None if there is none."""
        return max(self.numbers(), default=None)

    def next_number(self) -> int:
        """Return the highest committed number plus one, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def folder(self, number: int) -> str:
        """Return the path of the given subfolder."""
        return files.join(self.path, f"{self.prefix}{number:08d}")

    def has(self, number: int) -> bool:
        """Return whether the given subfolder is committed."""
        return files.exists(self.spark, self.folder(number))

    def write(self, number: int, df: DataFrame) -> None:
        """Atomically write a table to the given subfolder. Writing the same number again is a no-op."""
        if not self.has(number):
            publish(df, self.folder(number))
            self._written.add(number)

    def expire(self, numbers: Iterable[int]) -> None:
        """Delete the given subfolders if this instance wrote them. Output from earlier runs is never deleted."""
        for number in self._written.intersection(numbers):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, self.folder(number))
            fs.delete(hadoop_path, True)
            self._written.remove(number)
