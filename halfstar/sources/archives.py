"""Readers for zip archives of rating and catalogue lines.

Python only decompresses the members, into blocks of whole lines. The blocks are then repartitioned,
so even a single very large archive is split into lines and parsed in parallel.
"""

import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.cleaning import deduplicate_catalogue
from halfstar.operators.joins import lookup_join, stack
from halfstar.runtime import (
    micro_batch_bytes,
    register_pickle_by_value,
    estimate_num_tasks,
)
from halfstar.sources import files
from halfstar.sources.delimited import (
    is_rating_line,
    find_malformed_rating_lines,
    parse_movie_lines,
    parse_rating_lines,
)
from halfstar.sources.scratch import store
from halfstar.sources.zip_format import (
    BLOCKS_SCHEMA,
    MAX_LINE_BYTES,
    TASK_BYTES,
    ZipDirectory,
    ZipLines,
    to_record_batches,
    is_reachable,
    read_blocks,
)

register_pickle_by_value(__name__)

# Expected archive members, which may be nested in a directory of any name.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

_MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)
_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"
_BLOCKS = BLOCKS_SCHEMA.insert(0, pa.field("archive_id", pa.int64()))


def archive_file_name(archive_id: int) -> str:
    """Return a file name that parses back to the same archive ID."""
    return f"archive={archive_id}.zip"


def _parse_archive_id(path: Column) -> Column:
    """Parse a file name's trailing number or date, as in 'delivery-000703.zip', falling back to a hash of the name."""
    normalized_path = regexp_replace(
        path, r"(?i)([0-9]{4})-([0-9]{2})-([0-9]{2}\.zip)\z", "$1$2$3"
    )
    parsed_id = regexp_extract(
        normalized_path, r"(?i)((?<==)-[0-9]+|[0-9]+)\.zip\z", 1
    ).try_cast("long")
    return coalesce(parsed_id, xxhash64(substring_index(path, "/", -1)))


def _to_archives(files_df: DataFrame) -> DataFrame:
    """Select ``archive_id``, ``file_name`` and ``content`` from a batch or stream of binary files."""
    file_name = substring_index("path", "/", -1)
    return files_df.select(
        _parse_archive_id(col("path")).alias("archive_id"),
        file_name.alias("file_name"),
        "content",
    )


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").schema(_BINARY_FILES).load(folder)


def _find_skipped_empty_files(scan_df: DataFrame) -> DataFrame:
    """Find the zero-byte files that a scan lists but skips, so that they can be reported as unreadable."""
    file_name = url_decode(
        replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    )
    listed_df = _to_archives(
        files.list_input_files(scan_df).select(
            file_name.alias("path"), lit(b"").alias("content")
        )
    )
    return listed_df.join(
        _to_archives(scan_df).select("file_name"), "file_name", "left_anti"
    )


def find_empty_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's zero-byte files as archive rows."""
    return _find_skipped_empty_files(_scan_binary_files(spark, folder))


def _validate_unique_ids(file_names_df: DataFrame) -> None:
    """Raise if an ``archive_id`` maps to multiple files, i.e. its ``first_name`` and ``last_name`` differ."""
    collisions_df = file_names_df.where(col("first_name") != col("last_name"))
    if collision := collisions_df.select(
        "archive_id", "first_name", "last_name"
    ).first():
        raise ValueError(
            "archive {} would be both {} and {}; give each file a number of its own".format(
                *collision
            )
        )


def _min_max_file_names() -> list[Column]:
    return [
        F.min("file_name").alias("first_name"),
        F.max("file_name").alias("last_name"),
    ]


def read_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as an archive row of up to 2 GiB. Raise if two file names map to the same ID."""
    scan_df = _scan_binary_files(spark, folder)
    archives_df = _to_archives(scan_df).unionByName(_find_skipped_empty_files(scan_df))
    _validate_unique_ids(archives_df.groupBy("archive_id").agg(*_min_max_file_names()))
    return archives_df


def stream_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that land in a folder as archive rows. Spark's file source skips zero-byte files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILES)
    return _to_archives(
        reader.option("maxBytesPerTrigger", micro_batch_bytes(spark)).load(folder)
    )


def _read_zip_source(
    spark: SparkSession, source: type[DataSource], folder: str, **options: str | int
) -> DataFrame:
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).options(
        tasks=spark.sparkContext.defaultParallelism, **options
    )
    return reader.load(files.arrow_uri(spark, folder)).select(
        _parse_archive_id(col("file_name")).alias("archive_id"), "*"
    )


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's declared members and sizes from its central directory only; see ``ZipDirectory``."""
    return _read_zip_source(spark, ZipDirectory, folder).drop("file_name")


def _unzip(
    batches: Iterator[pa.RecordBatch], longest_line: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        {"archive_id": archive_id.as_py(), **block}
        for batch in batches
        for archive_id, content in zip(batch["archive_id"], batch["content"])
        for block in read_blocks(io.BytesIO(content.as_py()), _MEMBERS, longest_line)
    )
    return to_record_batches(blocks, _BLOCKS)


class UnpackedArchives:
    """The contents of a set of archives, extracted and materialized once on construction.

    A corrupt archive yields no lines. A line over ``longest_line`` bytes is rejected without affecting the others.
    """

    def __init__(self, blocks: DataFrame):
        self._blocks = store(blocks)
        # Corruption may only be detected after some lines have been emitted, and by a different task.
        statuses_by_archive = self._blocks.where(isnotnull("status")).groupBy(
            "archive_id"
        )
        summary_df = statuses_by_archive.agg(
            F.min("reason").alias("reason"), *_min_max_file_names()
        )
        self._refused = store(
            summary_df.where(
                isnotnull("reason") | (col("first_name") != col("last_name"))
            )
        )

    @classmethod
    def of_table(
        cls, archives_df: DataFrame, longest_line: int = MAX_LINE_BYTES
    ) -> "UnpackedArchives":
        """Unzip the ``content`` of each row."""
        num_tasks = estimate_num_tasks(archives_df)
        unzip = partial(_unzip, longest_line=longest_line)
        blocks = (
            archives_df.select("archive_id", "content")
            .coalesce(num_tasks)
            .mapInArrow(unzip, from_arrow_schema(_BLOCKS))
        )
        return cls(
            blocks.repartition(num_tasks, "archive_id", "first_line").withColumn(
                "file_name", lit("")
            )
        )

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        longest_line: int = MAX_LINE_BYTES,
        task_bytes: int = TASK_BYTES,
    ) -> "UnpackedArchives":
        """Unzip every file in a folder, regardless of size. Raise if two file names map to the same ID.

        If only Spark has a connector for the file system, fall back to reading whole files with ``read_zip_files``.
        """
        if not is_reachable(files.arrow_uri(spark, folder)):
            return cls.of_table(read_zip_files(spark, folder), longest_line)
        options = {
            "members": ",".join(_MEMBERS),
            "longest_line": longest_line,
            "task_bytes": task_bytes,
        }
        unpacked = cls(
            _read_zip_source(spark, ZipLines, folder, **options).repartition(
                "archive_id", "first_line"
            )
        )
        _validate_unique_ids(unpacked._refused)
        return unpacked

    def lines(self, member: str) -> DataFrame:
        """Return a member's lines as ``archive_id``, 1-based ``line_no`` and ``line``, which is null if too long."""
        exploded_lines = posexplode_outer(split("text", "\n")).alias("offset", "line")
        lines_df = self._sound_blocks(col("member") == member).select(
            "archive_id", "first_line", exploded_lines
        )
        line_no = col("first_line") + coalesce("offset", lit(0))
        return lines_df.select("archive_id", line_no.alias("line_no"), "line")

    def ratings(self) -> DataFrame:
        """Parse every four-field rating line into typed columns."""
        return parse_rating_lines(self.lines(RATINGS_MEMBER))

    def movie_entries(self) -> DataFrame:
        """Parse every catalogue line into typed movie columns."""
        return parse_movie_lines(self.lines(MOVIES_MEMBER))

    def catalogue(self) -> DataFrame:
        """Deduplicate the catalogue across archives, keeping each movie's last line from its latest archive."""
        return deduplicate_catalogue(self.movie_entries(), ["archive_id", "line_no"])

    def rejects(self) -> DataFrame:
        """Return malformed rating lines, oversized lines and unreadable archives, each with a ``reason``."""
        oversized_df = self._sound_blocks(
            isnotnull("member") & isnotnull("reason")
        ).selectExpr(
            "archive_id",
            "first_line AS line_no",
            "concat(reason, ' in ', member) AS reason",
        )
        malformed_df = find_malformed_rating_lines(
            self.lines(RATINGS_MEMBER).where(isnotnull("line"))
        )
        return stack(
            malformed_df, oversized_df, self._refused.select("archive_id", "reason")
        )

    def ledger(self) -> DataFrame:
        """Return each archive's ``status`` and its counts of accepted, rejected and catalogue lines."""
        accepted_count = count_if(is_rating_line())
        stats_df = stack(
            self._blocks.where(isnotnull("status"))
            .groupBy("archive_id")
            .agg(F.max("status").alias("status")),
            self.lines(RATINGS_MEMBER)
            .groupBy("archive_id")
            .agg(
                accepted_count.alias("accepted_lines"),
                (count("*") - accepted_count).alias("rejected_lines"),
            ),
            self.lines(MOVIES_MEMBER)
            .groupBy("archive_id")
            .agg(count("*").alias("catalogue_lines")),
        )
        counts = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in stats_df.columns
            if name.endswith("_lines")
        ]
        return stats_df.groupBy("archive_id").agg(
            F.max("status").alias("status"), *counts
        )

    def _sound_blocks(self, condition: Column) -> DataFrame:
        return lookup_join(
            self._blocks.where(condition),
            self._refused.select("archive_id"),
            "archive_id",
            "left_anti",
        )
