"""Headerless '::'-delimited text: ``user_id::movie_id::rating::ts`` and ``movie_id::title::genres``.

Spark's CSV reader is not used because it drops blank lines, interprets quotes and does not expose
source line numbers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import StructType

from halfstar.functions.parsing import split_fields, parse_field
from halfstar.sources.scratch import store
from halfstar.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

LineReader = Callable[[SparkSession, str], DataFrame]

_RATING_FIELD_COUNT = 4
_MOVIE_FIELD_COUNT = 3


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as ``line_id``, ``file_name`` and ``line``, numbering lines from 1 in file order.

    Large files are still read in parallel: lines are counted per file split, and only the list of splits,
    which Spark already holds to plan the scan, is cumulatively summed in one partition and broadcast.
    The lines are materialized first, because a second scan might split the files differently.
    """
    lines_df = store(
        spark.read.schema("line string")
        .text(path)
        .select(
            "line",
            "_metadata.file_name",
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    counts_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("position").alias("last")
    )
    offsets_df = counts_df.select(
        *split_keys,
        (F.sum("lines").over(Window.orderBy(*split_keys)) - col("last")).alias(
            "offset"
        ),
    )
    joined_df = lines_df.join(broadcast(offsets_df), split_keys)
    return joined_df.select(
        (col("position") + col("offset")).alias("line_id"), "file_name", "line"
    )


def write_numbered_lines(lines_df: DataFrame, path: str) -> None:
    """Write text files with each line prefixed by its ``line_id`` and a tab.

    Embedded line feeds are percent-encoded, so that each record stays on one line.
    """
    encoded_line = replace(replace("line", lit("%"), lit("%25")), lit("\n"), lit("%0A"))
    lines_df.select(concat_ws("\t", "line_id", encoded_line)).write.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_numbered_lines`` output with the same schema as ``read_lines``, preserving line IDs."""
    parts = split("numbered", "\t", 2)
    decoded_line = replace(
        replace(parts[1], lit("%0A"), lit("\n")), lit("%25"), lit("%")
    )
    return (
        spark.read.schema("numbered string")
        .text(path, lineSep="\n")
        .select(
            parts[0].cast("long").alias("line_id"),
            "_metadata.file_name",
            decoded_line.alias("line"),
        )
    )


def _parse_fields(lines_df: DataFrame, fields: Column, schema: str) -> DataFrame:
    typed_columns = {
        column.name: parse_field(col("_fields"), index, column.dataType.simpleString())
        for index, column in enumerate(StructType.fromDDL(schema))
    }
    return (
        lines_df.withColumn("_fields", fields)
        .withColumns(typed_columns)
        .drop("line", "_fields")
    )


def is_rating_line() -> Column:
    """Return a predicate that checks whether ``line`` has the field count of a rating."""
    return size(split_fields("line")) == _RATING_FIELD_COUNT


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Keep four-field lines and replace ``line`` with typed rating columns. Value ranges are not validated."""
    return _parse_fields(
        lines_df.filter(is_rating_line()), split_fields("line"), RATINGS_SCHEMA
    )


def find_malformed_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_rating_lines`` drops, each with a ``reason``."""
    field_count_error = format_string(
        f"%d fields instead of {_RATING_FIELD_COUNT}", size(split_fields("line"))
    )
    reason = when(trim("line") == "", "blank line").otherwise(field_count_error)
    return lines_df.filter(~is_rating_line()).withColumn("reason", reason)


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with typed movie columns. Title and genres are kept verbatim, and are empty if missing."""
    return _parse_fields(
        lines_df, split_fields("line", _MOVIE_FIELD_COUNT), MOVIES_SCHEMA
    )


def find_invalid_movie_ids(movies_df: DataFrame) -> DataFrame:
    """Return one row per duplicate movie ID and one for all unparsable IDs, with line counts and ranges."""
    id_stats_df = movies_df.groupBy("movie_id").agg(
        count("*").alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    problem = when(isnull("movie_id"), "unparsable id").when(
        col("n_lines") > 1, "repeated id"
    )
    return id_stats_df.withColumn("problem", problem).filter(isnotnull("problem"))
