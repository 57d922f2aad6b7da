"""Synthetic test texts and helpers for building tables from them."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.sources.tables import create_small_table

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces   and\ttabs\r\n\n end  ",
    " " * 47 + "x" + " " * 15 + "y" + " " * 17,
    "<s> </s> <unk> <0x41> ▁ mark▁▁er",
    "Ünï ß İ K 日本語 🙂 \x00   � é",
    "a" * 300 + " 1234567890",
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with very few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstuvwzéß", k=rng.randint(4, 11)))
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(random_words(seed, num_words))


def split_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return create_small_table(spark, rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*names, "word", "bits", "noted_key", "a.b"]}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the ``documents`` and ``benchmark`` tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM read_parquet(?)",
            [f"{data_dir}/{table_name}.parquet"],
        )
    return pa.table(connection.sql(sql))
