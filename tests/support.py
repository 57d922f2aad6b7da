"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.plans.common_sql import clean, with_movie_features
from halfstar.sources.tables import SCHEMAS


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def build_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive from the given (name, content) members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle (Exchange) in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", physical_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [f"{data_dir}/{name}.parquet"],
        )
    return connection


def training_rows(data_dir: str) -> pd.DataFrame:
    """Return the cleaned ratings with their ``genre_list`` and ``age`` features, computed with DuckDB."""
    return (
        connect(data_dir)
        .sql(f"FROM {with_movie_features(clean('ratings'))}")
        .to_arrow_table()
        .to_pandas()
    )


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    rounded_columns = {
        name: table[name].to_numpy().round(7)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual[name].type):
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"
