"""Helpers for reading corpus tables, configuring the Arrow batch size and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def set_default_arrow_batch_bytes(spark: SparkSession, size: str = "4000k") -> None:
    """Set the approximate size of Arrow batches sent to Python, unless the session already configures it.

    The JVM and the Python worker each hold several off-heap copies of a batch, and batches of long
    texts reach Spark's default limit of 64 MiB.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, size))


def get_tokenizer_path(name: str = PIECE_MODEL_FILE, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
