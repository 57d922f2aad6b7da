"""Tests for reading zip files by byte range. Both the valid and the corrupt archives are synthetic."""

import io
import random
import re
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, spark_partition_id

from halfstar.plans.ingestion import archive_inventory
from halfstar.sources import archives
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, UnpackedArchives
from halfstar.sources.zip_format import (
    RangedFile,
    StorageError,
    ZipLines,
    plan_partitions,
    read_blocks,
)
from tests.support import rows_of, build_zip
from tests.test_archives import DELIVERIES, VALID_ZIP, create_archives_df

MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)


class FlakyFile:
    """In-memory file that counts the bytes requested and raises OSError once they exceed `breaks_after`."""

    def __init__(self, content, breaks_after=float("inf")):
        self.file = pa.BufferReader(content)
        self.fetched = 0
        self.breaks_after = breaks_after
        self.size = self.file.size

    def read_at(self, length, offset):
        self.fetched += length
        if self.fetched > self.breaks_after:
            raise OSError("connection reset")
        return self.file.read_at(length, offset)


def write_archive_folder(path, contents):
    for archive_id, content in contents.items():
        (path / f"delivery-{archive_id}.zip").write_bytes(content)
    return str(path)


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.text("ab\r\n", max_size=60), st.integers(1, 8))
def test_text_is_null_only_for_lines_over_max_length(text, max_length):
    *blocks, status = read_blocks(
        io.BytesIO(build_zip([(RATINGS_MEMBER, text)])), [RATINGS_MEMBER], max_length
    )
    lines = [
        numbered_line
        for block in blocks
        for numbered_line in enumerate(
            block["text"].split("\n") if "text" in block else [None],
            block["first_line"],
        )
    ]
    expected = re.split("\r?\n", text)
    expected = expected if expected[-1] else expected[:-1]
    assert status == {"status": "ok"}
    assert lines == list(
        enumerate((line if len(line) <= max_length else None for line in expected), 1)
    )


def test_task_fetches_only_central_directory_and_assigned_member():
    random_bytes = random.Random(0).randbytes(2_000_000)
    storage = FlakyFile(
        build_zip(
            [
                ("a.bin", random_bytes),
                (MOVIES_MEMBER, "1::A::B"),
                (RATINGS_MEMBER, random_bytes),
            ]
        )
    )
    blocks = list(read_blocks(RangedFile(storage), MEMBERS, part=MOVIES_MEMBER))
    assert blocks == [
        {"member": MOVIES_MEMBER, "first_line": 1, "text": "1::A::B"},
        {"status": "ok"},
    ]
    assert storage.fetched < 1000


def test_storage_error_fails_task_instead_of_marking_archive_unreadable():
    with pytest.raises(StorageError):
        list(read_blocks(RangedFile(FlakyFile(VALID_ZIP, breaks_after=200)), MEMBERS))


def test_plan_partitions_groups_small_files_and_splits_large_files_by_member():
    file_sizes = {f"small-{i:03d}": 1000 for i in range(400)} | {
        "large": 10**9,
        "huge": 10**11,
    }
    partitions = plan_partitions(file_sizes, ["r", "m"], task_bytes=2**25, tasks=8)
    assert partitions[:4] == [
        (["huge"], "r"),
        (["huge"], "m"),
        (["large"], "r"),
        (["large"], "m"),
    ]
    assert [len(paths) for paths, _ in partitions[4:]] == [50] * 8
    assert {path for paths, _ in partitions for path in paths} == set(file_sizes)


@pytest.mark.parametrize("route", ["whole", "by member", "without a connector"])
def test_folder_and_table_sources_return_same_rows(spark, tmp_path, monkeypatch, route):
    monkeypatch.setattr(
        archives, "is_reachable", lambda _: route != "without a connector"
    )
    (tmp_path / "_SUCCESS").touch()
    task_bytes = 1 if route == "by member" else 2**20
    actual = UnpackedArchives.of_folder(
        spark, write_archive_folder(tmp_path, DELIVERIES), task_bytes=task_bytes
    )
    expected = UnpackedArchives.of_table(create_archives_df(spark, DELIVERIES))
    for view in ("ratings", "movie_entries", "rejects", "ledger"):
        assert rows_of(getattr(actual, view)()) == rows_of(
            getattr(expected, view)()
        ), view


def test_oversized_line_is_rejected_without_affecting_other_lines(spark, tmp_path):
    members = [
        (RATINGS_MEMBER, f"1::2::3::4\n{'9' * 700_000}\r\n5::6::4::7"),
        (MOVIES_MEMBER, "2::A::B\n" + "x" * 501),
    ]
    unpacked = UnpackedArchives.of_folder(
        spark, write_archive_folder(tmp_path, {1: build_zip(members)}), longest_line=500
    )
    assert rows_of(unpacked.lines(RATINGS_MEMBER)) == [
        (1, 1, "1::2::3::4"),
        (1, 2, None),
        (1, 3, "5::6::4::7"),
    ]
    assert rows_of(unpacked.ratings()) == [(1, 1, 1, 2, 3.0, 4), (1, 3, 5, 6, 4.0, 7)]
    assert rows_of(unpacked.catalogue()) == [(2, "A", "B")]
    assert rows_of(unpacked.ledger()) == [(1, "ok", 2, 1, 2)]
    assert rows_of(unpacked.rejects()) == [
        (1, 2, None, f"line of more than 500 bytes in {m}") for m in sorted(MEMBERS)
    ]


def test_five_gigabyte_archive_is_read_with_one_task_per_member(spark, tmp_path):
    # Write a sparse file so that the gap between the two members uses no disk space.
    with open(tmp_path / "delivery-1.zip", "wb") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        archive.writestr(MOVIES_MEMBER, "2::A::B")
        archive.start_dir = 5 * 2**30
        archive.writestr(RATINGS_MEMBER, "1::2::3::4")
    spark.dataSource.register(ZipLines)
    blocks_df = (
        spark.read.format("zip_lines")
        .option("members", ",".join(MEMBERS))
        .load(str(tmp_path))
    )
    assert rows_of(
        blocks_df.select(spark_partition_id(), coalesce("text", "status"))
    ) == [
        (0, "1::2::3::4"),
        (0, "ok"),
        (1, "2::A::B"),
        (1, "ok"),
        (2, "ok"),
    ]


def test_duplicate_archive_ids_raise_error(spark, tmp_path):
    with pytest.raises(ValueError, match="both delivery-07.zip and delivery-7.zip"):
        UnpackedArchives.of_folder(
            spark, write_archive_folder(tmp_path, {"07": VALID_ZIP, "7": b""})
        )


def test_inventory_matches_zip_central_directories(spark, medium_data):
    expected_members, unreadable_ids = [], []
    for row in pq.read_table(f"{medium_data}/rating_archives.parquet").to_pylist():
        if zipfile.is_zipfile(content := io.BytesIO(row["content"])):
            entries = enumerate(zipfile.ZipFile(content).infolist(), 1)
            expected_members += [
                (row["archive_id"], n, e.filename, e.compress_size, e.file_size, None)
                for n, e in entries
            ]
        else:
            unreadable_ids.append(row["archive_id"])
    inventory = rows_of(archive_inventory(spark, medium_data))
    assert [row for row in inventory if not row[-1]] == sorted(expected_members)
    assert unreadable_ids and [row[0] for row in inventory if row[-1]] == sorted(
        unreadable_ids
    )
