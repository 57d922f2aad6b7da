"""Make WARC files that were gzipped as a single stream seekable and splittable.

A single-stream file can only be read sequentially. The normaliser decompresses it once, writes each
record as a separate gzip member, and stores the member offsets in a JSON Lines sidecar index. The result
is still a valid ``.warc.gz``, but supports parallel reads and random access to individual records.

Tasks stream the files through PyArrow, which must have access to their file system. Memory use is
independent of file size and, during normalisation, of the size of a record's block.
"""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit

from halfstar.llm.buffers import slice_by_size
from halfstar.runtime import register_pickle_by_value, shuffle_partitions
from halfstar.sources import files
from halfstar.sources.outputs import publishing

register_pickle_by_value(__name__)

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, block_bytes bigint, record_type string, url string"
_REPORT_SCHEMA = "source string, archive string, n_records bigint, problem string"
_REPORT_FOLDER = "_report"

_GZIP_WBITS = 31
_COPY_BUFFER_BYTES = 2**20
# Headers may be up to Spark's maximum value size. The version line has a small limit, so invalid input fails fast.
_MAX_HEADER_BYTES = 2**31 - 1
_MAX_VERSION_LINE_BYTES = 2**10
_RANGE_BYTES = 4 * 2**20
_RECORD_END = b"\r\n\r\n"


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_next_header(stream: BinaryIO) -> list[bytes]:
    """Return the next record's header lines without line endings, or an empty list at EOF."""
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while line := stream.readline(
        remaining_bytes if lines else _MAX_VERSION_LINE_BYTES
    ):
        remaining_bytes -= len(line)
        if line.strip():
            lines.append(line.rstrip(b"\r\n"))
            if not lines[0].startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
        elif lines:
            return lines
    if lines or not remaining_bytes:
        raise ValueError("a header has no end")
    return []


def _copy_record(
    header: list[bytes], source: BinaryIO, target: BinaryIO, level: int
) -> dict:
    """Write a record as one gzip member and return its index entry. The member is closed even on truncated input."""
    split_lines = (line.decode(errors="replace").partition(":") for line in header[1:])
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    size = remaining_bytes = int(fields["content-length"])
    offset = target.tell()
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    try:
        target.write(compressor.compress(b"\r\n".join(header) + _RECORD_END))
        while remaining_bytes:
            if not (chunk := source.read(min(remaining_bytes, _COPY_BUFFER_BYTES))):
                raise EOFError("a record is cut off")
            target.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
    finally:
        target.write(compressor.compress(_RECORD_END) + compressor.flush())
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    return {
        "offset": offset,
        "length": target.tell() - offset,
        "block_bytes": size,
        "record_type": record_type,
        "url": url,
    }


def _normalise_file(source_uri: str, folder_uri: str, level: int) -> dict:
    """Rewrite and index one archive, and return its report row.

    Both files are renamed into place only once complete, so failed or retried tasks are safe.
    """
    name = unquote(source_uri.rpartition("/")[2])
    name = name if name.endswith(".warc.gz") else f"{name}.warc.gz"
    (source_fs, source_path), (target_fs, folder) = _resolve_filesystem(
        source_uri
    ), _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    report = {"source": source_uri, "archive": name, "n_records": 0, "problem": None}
    with (
        source_fs.open_input_stream(
            source_path, None, _COPY_BUFFER_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed) as source,
        target_fs.open_output_stream(temp_path, None, _COPY_BUFFER_BYTES) as target,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, None, _COPY_BUFFER_BYTES
        ) as sidecar,
    ):
        try:
            while header := _read_next_header(source):
                entry = {"archive": name, **_copy_record(header, source, target, level)}
                sidecar.write(json.dumps(entry).encode() + b"\n")
                report["n_records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            report["problem"] = str(error)
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{folder}/{name}{suffix}")
    return report


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], folder_uri: str, level: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "source": pa.string(),
            "archive": pa.string(),
            "n_records": pa.int64(),
            "problem": pa.string(),
        }
    )
    for batch in batches:
        for source_uri in batch[0].to_pylist():
            yield pa.RecordBatch.from_pylist(
                [_normalise_file(source_uri, folder_uri, level)], schema
            )


def _require_distinct_names(report: DataFrame) -> None:
    sources = report.groupBy("archive").agg(
        F.min("source").alias("one"), F.max("source").alias("other")
    )
    if collision := sources.filter(col("one") != col("other")).first():
        raise ValueError(
            f"{collision.one} and {collision.other} would both become {collision.archive}; normalise them separately"
        )


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 4
) -> DataFrame:
    """Rewrite each file in ``source`` into the new ``folder`` at gzip ``level``, and return a per-file report.

    The report has ``source``, ``archive``, ``n_records`` and, for corrupt files, the error in ``problem``.
    Records before the corruption are kept and indexed. Zero-byte files have no records and are skipped.
    If two output file names collide, this raises ``ValueError`` and the folder is not created.
    """
    paths = spark.read.format("binaryFile").load(source).select("_metadata.file_path")
    with publishing(spark, folder) as staging_path:
        files.make_folder(spark, staging_path)
        rewrite = partial(
            _normalise_batches,
            folder_uri=files.qualify_path(spark, staging_path),
            level=level,
        )
        report_path = files.join(staging_path, _REPORT_FOLDER, "files")
        paths.mapInArrow(rewrite, _REPORT_SCHEMA).write.parquet(report_path)
        _require_distinct_names(spark.read.schema(_REPORT_SCHEMA).parquet(report_path))
    return spark.read.schema(_REPORT_SCHEMA).parquet(
        files.join(folder, _REPORT_FOLDER, "files")
    )


def require_complete(report: DataFrame, expected_count: int) -> None:
    """Raise ``ValueError`` unless the ``normalise_archives`` report has ``expected_count`` records and no errors."""
    error = F.min(concat("source", lit(": "), "problem"))
    actual_count, error = report.agg(
        coalesce(F.sum("n_records"), lit(0)), error
    ).first()
    if error or actual_count != expected_count:
        raise ValueError(
            f"{actual_count} of {expected_count} records could be read; {error or 'no file shows damage'}"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's ``archive``, ``offset``, ``length``, type and ``url``."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def _iter_members(entries: pa.RecordBatch, folder_uri: str) -> Iterator[bytes]:
    """Yield the decompressed gzip member for each index entry. Contiguous members are fetched in one read."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    lengths = entries["length"].to_numpy()
    gaps = entries["offset"].to_numpy() - (lengths.cumsum() - lengths)
    archives = entries["archive"].to_pylist()
    for (archive, _), group in groupby(
        range(len(entries)), lambda row: (archives[row], gaps[row])
    ):
        rows = list(group)
        with filesystem.open_input_file(f"{folder}/{archive}") as file:
            compressed = pa.BufferReader(
                file.read_at(lengths[rows].sum(), entries["offset"][rows[0]].as_py())
            )
        yield from (
            zlib.decompress(compressed.read(length), _GZIP_WBITS)
            for length in lengths[rows]
        )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["block_bytes"].to_numpy(), _RANGE_BYTES):
            records = [
                member[: -len(_RECORD_END)].split(_RECORD_END, 1)
                for member in _iter_members(batch[rows], folder_uri)
            ]
            headers, blocks = (
                pa.array(values, pa.binary()) for values in zip(*records)
            )
            yield batch[rows].append_column("header", headers).append_column(
                "block", blocks
            )


def read_members(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Return the index entries matching ``where``, with ``header`` and ``block`` fetched by byte-range reads."""
    entries = read_index(spark, folder).filter(lit(True) if where is None else where)
    partitioned = entries.repartition(
        shuffle_partitions(spark), "archive", floor(col("offset") / _RANGE_BYTES)
    )
    fetch = partial(_fetch_records, folder_uri=files.qualify_path(spark, folder))
    members = partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, f"{_INDEX_SCHEMA}, header binary, block binary"
    )
    return members.withColumn("header", col("header").cast("string"))
