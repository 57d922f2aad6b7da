"""Tests for writing, normalising and reading WARC files."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from halfstar.llm import queries
from halfstar.llm.warc import read_records, write_archives
from halfstar.llm.warc_members import INDEX_SUFFIX, _normalise_file, normalise_archives
from halfstar.sources.tables import create_small_table
from tests.llm.support import random_text, read_table_rows, add_conflicting_columns
from tests.support import rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def _expected_summaries(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in pages
            if other_id is not None and (text or "") == (html or "")
        )
        is_revisit = page_id not in (None, original_id) and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", original_id) if is_revisit else ("response", None)),
            )
        )
    return rows


def _build_warc_record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record as a third-party crawler might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: file:{record_id}\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, no_broadcast, tmp_path, min_bytes):
    # Synthetic data, including a URL and a payload that attempt WARC header injection.
    pages = [
        (None, "http://a", "<p>é</p>"),
        (-3, None, None),
        (
            1,
            "http://b\r\nWARC-Type: revisit",
            "WARC/1.1\r\nContent-Length: 1\r\n\r\n\x00\r\n\r\n",
        ),
        (2, "http://c", ""),
        (3, "http://d", random_text(0, 300_000)),
        (4, "http://e", "<p>é</p>"),
        *((page_id, "http://e", "<p>é</p>") for page_id in sorted([*range(4, 300), 9])),
    ]
    pages_df = add_conflicting_columns(
        create_small_table(spark, pages, PAGES_SCHEMA),
        ["text", "doc_id", "digest", "refers_to"],
    )
    raw_dir = str(tmp_path / "whole 100%")
    normalised_dir = str(tmp_path / "split é")
    write_archives(pages_df, raw_dir, min_bytes)
    report_df = normalise_archives(spark, raw_dir, normalised_dir)
    assert tuple(report_df.agg(F.sum("n_records"), count("problem")).first()) == (
        len(pages),
        0,
    )

    records_df = read_records(spark, normalised_dir)
    assert rows_of(records_df.select(SUMMARY_COLUMNS)) == _expected_summaries(
        pages, min_bytes
    )
    payload_by_id = {page_id: (text or "").encode() for page_id, _, text in pages}
    assert all(
        row.payload
        == (b"" if row.refers_to is not None else payload_by_id[row.page_id])
        for row in records_df.collect()
    )
    assert rows_of(
        read_records(spark, normalised_dir, col("url") == "about:blank").select(
            "page_id"
        )
    ) == [(-3,)]


def test_normalise_writes_one_indexed_gzip_member_per_record_and_is_idempotent(
    tmp_path,
):
    records = [
        _build_warc_record(record_id, random.Random(record_id).randbytes(size))
        for record_id, size in enumerate([0, 9, 3_000_000, 70])
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    (output_dir := tmp_path / "out").mkdir()
    for _ in range(2):
        _normalise_file(
            (tmp_path / "crawl.warc.gz").as_uri(), output_dir.as_uri(), level=1
        )

    assert sorted(path.name for path in output_dir.iterdir()) == [
        "crawl.warc.gz",
        "crawl.warc.gz" + INDEX_SUFFIX,
    ]
    compressed = (output_dir / "crawl.warc.gz").read_bytes()
    assert gzip.decompress(compressed) == b"".join(records)
    index_entries = map(
        json.loads,
        (output_dir / f"crawl.warc.gz{INDEX_SUFFIX}").read_text().splitlines(),
    )
    for record, entry in zip(records, index_entries, strict=True):
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(compressed[entry["offset"] :][: entry["length"]])
            == record
        )
        assert decompressor.eof and not decompressor.unused_data


def test_reports_corrupt_files_and_keeps_complete_records(spark, tmp_path):
    # These files are deliberately corrupted.
    small_record = _build_warc_record(0, b"\xff\xfe")
    large_record = _build_warc_record(1, random.Random(0).randbytes(400_000))
    contents = {
        "cut.warc.gz": gzip.compress(small_record + large_record)[:-1000],
        "short.warc.gz": gzip.compress(small_record + large_record[:-100]),
        "junk.warc.gz": gzip.compress(small_record + b"no header\r\n"),
        "plain.warc.gz": b"not gzip",
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    report_df = normalise_archives(spark, str(input_dir), str(tmp_path / "out"))
    expected_counts = {name: int(name != "plain.warc.gz") for name in contents}
    assert {
        row.archive: row.n_records
        for row in report_df.filter(isnotnull("problem")).collect()
    } == expected_counts
    assert (
        rows_of(read_records(spark, str(tmp_path / "out")).select("url", "payload"))
        == [("file:0", b"\xff\xfe")] * 3
    )


def test_rejects_duplicate_file_names_instead_of_overwriting(spark, tmp_path):
    for record_id, segment in enumerate(["january", "february"]):
        (segment_dir := tmp_path / "in" / segment).mkdir(parents=True)
        (segment_dir / "crawl.warc.gz").write_bytes(
            gzip.compress(_build_warc_record(record_id, b"page"))
        )
    with pytest.raises(
        ValueError, match="february/crawl.warc.gz and .*january/crawl.warc.gz"
    ):
        normalise_archives(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_input_returns_no_records(spark, tmp_path):
    create_small_table(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_query_summarises_every_page(spark, small_data):
    pages = sorted(read_table_rows(small_data, "pages", "page_id", "url", "html"))
    assert rows_of(
        queries.archived_pages(spark, small_data).select(SUMMARY_COLUMNS)
    ) == _expected_summaries(pages)


def test_query_handles_very_long_url_and_fails_on_corrupt_file(
    spark, tmp_path, monkeypatch
):
    pages = [
        (
            n,
            "https://example.com/" + "x" * (2_000_000 if n == 10 else n),
            random_text(n, 9),
        )
        for n in range(100)
    ]
    create_small_table(spark, pages, PAGES_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert rows_of(
        queries.archived_pages(spark, str(tmp_path)).select("page_id", "url")
    ) == [row[:2] for row in pages]

    def write_and_truncate(df, output_dir):
        # Deliberately corrupt the largest archive by truncating it.
        write_archives(df, output_dir)
        largest_file = max(
            Path(output_dir).glob("*.gz"), key=lambda path: path.stat().st_size
        )
        largest_file.write_bytes(largest_file.read_bytes()[:-500])

    monkeypatch.setattr(queries, "write_archives", write_and_truncate)
    with pytest.raises(ValueError, match="of 100 records could be read"):
        queries.archived_pages(spark, str(tmp_path))
