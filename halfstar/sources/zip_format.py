"""Spark data sources for zip files, using range reads so that an archive is never fully loaded into memory.

    spark.dataSource.register(ZipLines)
    spark.read.format("zip_lines").option("members", "ratings.dat,movies.dat").load("file:///deliveries")

Partition planning lists the directory once and opens no files. Small archives share a partition. A large
archive gets one partition per requested member, plus one that validates the remaining members. Each of these
fetches only the central directory and its own members' bytes. The file system must be accessible to PyArrow.
"""

import contextlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LINE_BYTES = 256 * 2**20
TASK_BYTES = 32 * 2**20

# Each row is a block of lines, an oversized line (null ``text``), or an archive's ``status``.
BLOCKS_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "reason": pa.string(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
    }
)
_ENTRIES_SCHEMA = pa.schema(
    {
        "member_no": pa.int64(),
        "path": pa.string(),
        "packed_bytes": pa.int64(),
        "n_bytes": pa.int64(),
        "reason": pa.string(),
    }
)
_FILE_NAME_FIELD = pa.field("file_name", pa.string())

# Sentinel for all members that were not requested. It cannot collide with a member's base name.
_OTHER_MEMBERS_PART = "/"

_BLOCK_BYTES = 256 * 1024
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 256
_RANGE_BYTES = 2**20
# Estimated cost of opening a file, expressed as bytes read.
_OPEN_COST_BYTES = 64 * 1024

# Exceptions raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported content.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A file system failure. It does not imply a corrupt archive, so the task must fail and be retried."""


class RangedFile(io.RawIOBase):
    """A seekable file wrapper that fetches byte ranges on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._size)[whence]) < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(num_bytes, self._position) if num_bytes > 0 else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _read_line_blocks(member: BinaryIO, max_line_bytes: int) -> Iterator[dict]:
    first_line = 1
    while block := member.read(min(_BLOCK_BYTES, max_line_bytes)):
        # Only the line that spans the block boundary can exceed the limit. Two extra bytes allow for CRLF.
        tail_start = block.rfind(b"\n") + 1
        tail = block[tail_start:] + member.readline(
            max_line_bytes + 2 - (len(block) - tail_start)
        )
        too_long = (
            len(tail) - tail.endswith(b"\n") - tail.endswith(b"\r\n") > max_line_bytes
        )
        if lines := block[:tail_start] if too_long else block[:tail_start] + tail:
            text = (
                lines.decode(errors="replace").replace("\r\n", "\n").removesuffix("\n")
            )
            yield {"first_line": first_line, "text": text}
            first_line += text.count("\n") + 1
        if too_long:
            while tail and not tail.endswith(b"\n"):
                tail = member.readline(_BLOCK_BYTES)
            yield {
                "first_line": first_line,
                "reason": f"line of more than {max_line_bytes} bytes",
            }
            first_line += 1


def read_blocks(
    file: BinaryIO,
    members: Sequence[str],
    longest_line: int = MAX_LINE_BYTES,
    part: str | None = None,
) -> Iterator[dict]:
    """Yield ``BLOCKS_SCHEMA`` rows for the requested members, followed by the archive's status row.

    Members are matched by base name, and only the first match is used. Every member is decompressed and
    validated unless ``part`` selects a subset. Corruption may be detected after some blocks have been yielded.
    """
    try:
        archive = zipfile.ZipFile(file)
        missing = set(members)
        for entry in archive.infolist():
            name = entry.filename.rpartition("/")[2]
            name = name if name in missing else _OTHER_MEMBERS_PART
            missing.discard(name)
            if part not in (None, name):
                continue
            with archive.open(entry) as member:
                if name != _OTHER_MEMBERS_PART:
                    yield from (
                        {"member": name, **block}
                        for block in _read_line_blocks(member, longest_line)
                    )
                while member.read(_BLOCK_BYTES):
                    pass
    except _ZIP_ERRORS as error:
        yield {"status": "unreadable", "reason": str(error) or type(error).__name__}
    else:
        yield {"status": "incomplete" if missing else "ok"}


def _read_entries(file: BinaryIO) -> Iterator[dict]:
    try:
        entries = zipfile.ZipFile(file).infolist()
        sizes = pa.array(
            [(entry.compress_size, entry.file_size) for entry in entries],
            pa.list_(pa.int64()),
        )
    except _ZIP_ERRORS as error:
        yield {"reason": str(error) or type(error).__name__}
        return
    for member_no, (entry, (compressed_size, size)) in enumerate(
        zip(entries, sizes.to_pylist()), 1
    ):
        yield {
            "member_no": member_no,
            "path": entry.filename,
            "packed_bytes": compressed_size,
            "n_bytes": size,
        }


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of roughly ``_BATCH_BYTES`` each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        if (
            buffer_bytes := buffer_bytes + _ROW_BYTES + len(row.get("text", ""))
        ) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


class ZipPartition(NamedTuple):
    """The files read by one task, optionally restricted to the members selected by ``part``."""

    paths: list[str]
    part: str | None = None


def plan_partitions(
    sizes: Mapping[str, int], parts: Sequence[str | None], task_bytes: int, tasks: int
) -> list[ZipPartition]:
    """Assign files to partitions, large files first. Small files are packed into roughly ``tasks`` or more partitions."""
    large_paths = sorted(
        (path for path, size in sizes.items() if size > task_bytes),
        key=sizes.get,
        reverse=True,
    )
    costs = {
        path: size + _OPEN_COST_BYTES
        for path, size in sorted(sizes.items())
        if size <= task_bytes
    }
    partitions = [ZipPartition([path], part) for path in large_paths for part in parts]
    remaining_bytes = 0
    target_bytes = min(task_bytes, sum(costs.values()) / tasks)
    for path, cost in costs.items():
        if remaining_bytes <= 0:
            partitions.append(ZipPartition([]))
            remaining_bytes = target_bytes
        partitions[-1].paths.append(path)
        remaining_bytes -= cost
    return partitions or [ZipPartition([])]


class _DirectoryReader(DataSourceReader):
    columns = _ENTRIES_SCHEMA.insert(0, _FILE_NAME_FIELD)

    def __init__(self, options: Mapping[str, str]):
        self.system, self.root = pyarrow.fs.FileSystem.from_uri(options["path"])
        self.sizing = int(options.get("task_bytes", TASK_BYTES)), int(
            options.get("tasks", 1)
        )
        self.parts: Sequence[str | None] = [None]

    def partitions(self) -> list[InputPartition]:
        root = self.system.get_file_info(self.root)
        file_infos = (
            [root]
            if root.is_file
            else self.system.get_file_info(pyarrow.fs.FileSelector(self.root))
        )
        sizes = {
            info.path: info.size
            for info in file_infos
            if info.is_file and not info.base_name.startswith(("_", "."))
        }
        return [
            InputPartition(tuple(partition))
            for partition in plan_partitions(sizes, self.parts, *self.sizing)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return to_record_batches(self._all_rows(*partition.value), self.columns)

    def rows_of(self, file: BinaryIO, part: str | None) -> Iterator[dict]:
        """Return the output rows for a single archive."""
        return _read_entries(file)

    def _all_rows(self, paths: Sequence[str], part: str | None) -> Iterator[dict]:
        for path in paths:
            with self.system.open_input_file(path) as file:
                rows = self.rows_of(
                    io.BufferedReader(RangedFile(file), _RANGE_BYTES), part
                )
                yield from (
                    {"file_name": path.rpartition("/")[2], **row} for row in rows
                )


class _LineReader(_DirectoryReader):
    columns = BLOCKS_SCHEMA.insert(0, _FILE_NAME_FIELD)

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.members = options["members"].split(",")
        self.longest_line = int(options.get("longest_line", MAX_LINE_BYTES))
        self.parts = [*self.members, _OTHER_MEMBERS_PART]

    def rows_of(self, file: BinaryIO, part: str | None) -> Iterator[dict]:
        return read_blocks(file, self.members, self.longest_line, part)


class ZipLines(DataSource):
    """Data source that reads blocks of UTF-8 lines from the ``members`` of every archive in a directory.

    The output columns are ``file_name`` and those of ``BLOCKS_SCHEMA``. Other options are ``longest_line``
    and ``task_bytes`` (both in bytes) and ``tasks`` (the minimum task count). Each task that reads an archive
    emits a status row for it, and the archive is intact only if none of them is 'unreadable'.
    """

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> StructType:
        return from_arrow_schema(_LineReader.columns)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _LineReader(self.options)


class ZipDirectory(DataSource):
    """Data source that lists the members of every archive in a directory, one row per member.

    An archive whose central directory is unreadable produces a single row with the ``reason``.
    Nothing is decompressed, so corruption within a member is not detected.
    """

    @classmethod
    def name(cls) -> str:
        return "zip_directory"

    def schema(self) -> StructType:
        return from_arrow_schema(_DirectoryReader.columns)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _DirectoryReader(self.options)


def is_reachable(uri: str) -> bool:
    """Return whether PyArrow has a connector for the URI's file system."""
    with contextlib.suppress(OSError, pa.ArrowException):
        pyarrow.fs.FileSystem.from_uri(uri)
        return True
    return False
