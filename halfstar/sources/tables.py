"""Input tables and their schemas. Each table is stored as ``<name>.parquet`` in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources import files

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, received_ts bigint"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, ts bigint"
FEED_DELIVERIES_SCHEMA = f"delivery_id bigint, {FEED_SCHEMA}, delivered_ts bigint"
REQUEST_DELIVERIES_SCHEMA = f"{REQUESTS_SCHEMA}, delivered_ts bigint"
MOVIE_UPDATES_SCHEMA = (
    f"update_id bigint, {MOVIES_SCHEMA}, withdrawn boolean, changed_ts bigint"
)
LINES_SCHEMA = "line_id bigint, file_name string, line string"
ARCHIVES_SCHEMA = "archive_id bigint, file_name string, content binary"
REPORT_TITLES_SCHEMA = "title string, chart string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "holdout_ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "feed_deliveries": FEED_DELIVERIES_SCHEMA,
    "request_deliveries": REQUEST_DELIVERIES_SCHEMA,
    "movie_updates": MOVIE_UPDATES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_archives": ARCHIVES_SCHEMA,
    "report_titles": REPORT_TITLES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job's summary metrics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
