"""Intermediate tables, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the plan short, and tells Spark its true size.
Everything goes into one new folder per process, which is removed when the process ends.
"""

import atexit
import contextlib
import contextvars
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import files

_process_folders: dict[str, str] = {}
_process_folders_lock = threading.Lock()
_scoped_folders: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _remove_at_exit(system: Any, location: Any) -> None:
    with contextlib.suppress(Py4JError, OSError):
        system.delete(location, True)


def _get_process_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    with _process_folders_lock:
        if shared_folder not in _process_folders:
            folder = files.join(shared_folder, f"halfstar-{uuid.uuid4().hex}")
            files.make_folder(spark, folder)
            atexit.register(_remove_at_exit, *files.resolve_hadoop_path(spark, folder))
            _process_folders[shared_folder] = folder
        return _process_folders[shared_folder]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    folder = files.join(_get_process_folder(spark), uuid.uuid4().hex)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def _written(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    # Disable dictionary encoding, because Spark uses file size to decide what can be broadcast.
    table.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def store(table: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize the table to Parquet and read it back, by default in the same session."""
    spark = spark or table.sparkSession
    return _written(spark, table, new_scratch_path(spark))


class IterationCheckpointer:
    """Checkpoints a table on each iteration of an algorithm, retaining only the latest version."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize the table like ``store``, then delete the previous checkpoint."""
        checkpoint_df = _written(
            self._spark, table, folder := new_scratch_path(self._spark)
        )
        if self._folder:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = folder
        return checkpoint_df


def store_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, and delete the intermediate scratch tables it created."""
    folder = new_scratch_path(spark)
    with scope(spark):
        return _written(spark, build(), folder)


@contextlib.contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Long-running jobs need this to limit storage use."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
