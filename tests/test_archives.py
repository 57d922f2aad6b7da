"""Test ZIP archive ingestion. The corrupt archives are synthetic."""

import io
import re
import zipfile
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from halfstar.jobs import ingest
from halfstar.plans import (
    exploration,
    fitting,
    fitting_sql,
    ingestion,
    ingestion_sql,
    streams,
    tuning,
)
from halfstar.sources.archives import RATINGS_MEMBER, UnpackedArchives, read_zip_files
from halfstar.sources.replay import stage_zip_files
from halfstar.sources.tables import ARCHIVES_SCHEMA, read_table, create_small_table
from tests.support import (
    assert_same_rows,
    connect,
    largest_partition_fraction,
    rows_of,
    write_data_folder,
    build_zip,
)

VALID_ZIP = build_zip(
    [
        ("x/ratings.dat", "1::2::3::4\r\n\r\nbad\r\n5::6::4.5::7"),
        ("x/movies.dat", "2::Old::A\n2::Older::A\n"),
    ]
)
UNCOMPRESSED_ZIP = build_zip(
    [("ratings.dat", "1::2::3::4\n"), ("about.txt", "intact")], zipfile.ZIP_STORED
)
DELIVERIES = {
    1: VALID_ZIP,
    2: build_zip(
        [
            ("draft_ratings.dat", "9::9::1::9"),
            ("a/movies.dat", "2::Néw::B"),
            ("b/movies.dat", "2::Ignored::C"),
        ]
    ),
    3: VALID_ZIP[:-30],
    4: b"",
    5: b"no zip at all",
    6: UNCOMPRESSED_ZIP.replace(b"intact", b"broken"),
    7: build_zip([("ratings.dat", ""), ("movies.dat", "\n")]),
}
LINES_PER_ARCHIVE = 10**9


def create_archives_df(spark, contents):
    return create_small_table(
        spark,
        [(archive_id, "any", content) for archive_id, content in contents.items()],
        ARCHIVES_SCHEMA,
    )


@pytest.fixture(scope="module")
def unzipped(small_data, tmp_path_factory):
    """Return a DuckDB connection with the small dataset's archives extracted into tables of raw lines."""
    lines_by_member = {"ratings.dat": [], "movies.dat": []}
    for row in pq.read_table(f"{small_data}/rating_archives.parquet").to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(row["content"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        for member, member_rows in lines_by_member.items():
            for path in [
                path for path in archive.namelist() if path.split("/")[-1] == member
            ][:1]:
                raw_lines = re.split("\r?\n", archive.read(path).decode())
                first_id = row["archive_id"] * LINES_PER_ARCHIVE + 1
                numbered_lines = enumerate(
                    raw_lines[:-1] if raw_lines[-1] == "" else raw_lines, first_id
                )
                member_rows += [
                    (line_id, member, line) for line_id, line in numbered_lines
                ]
    data_dir = tmp_path_factory.mktemp("unzipped")
    return connect(
        write_data_folder(
            data_dir,
            rating_lines=lines_by_member["ratings.dat"],
            movie_lines=lines_by_member["movies.dat"],
        )
    )


def test_corrupt_archives_yield_no_rows_and_are_quarantined(spark, tmp_path):
    (tmp_path / "in box").mkdir()
    for archive_id, content in DELIVERIES.items():
        (tmp_path / f"in box/a+b 100%-{archive_id:03d}.zip").write_bytes(content)
    ratings_df = ingest.load_archives(
        spark, str(tmp_path / "in box"), str(tmp_path / "out")
    )
    assert rows_of(ratings_df) == [
        (1, 1, 1, 2, 3.0, 4, "Néw", "B"),
        (1, 4, 5, 6, 4.5, 7, None, None),
    ]
    rejects_df = (
        spark.read.parquet(str(tmp_path / "out/rejects"))
        .dropna(subset="reason")
        .select("archive_id", "line_no")
    )
    assert rows_of(rejects_df) == [
        (1, 2),
        (1, 3),
        (3, None),
        (4, None),
        (5, None),
        (6, None),
    ]


def test_archives_are_extracted_once_across_tables_and_reruns(
    spark, tmp_path, monkeypatch
):
    (source_dir := tmp_path / "in").mkdir()
    (source_dir / "1.zip").write_bytes(VALID_ZIP)
    monkeypatch.setattr(
        UnpackedArchives,
        "of_folder",
        unzip_spy := Mock(wraps=UnpackedArchives.of_folder),
    )
    for _ in range(2):
        assert (
            ingest.load_archives(spark, str(source_dir), str(tmp_path / "out")).count()
            == 2
        )
    assert unzip_spy.call_count == 1


def test_ledger_reports_status_and_counts_for_every_archive(spark):
    assert rows_of(
        UnpackedArchives.of_table(create_archives_df(spark, DELIVERIES)).ledger()
    ) == [
        (1, "ok", 2, 2, 2),
        (2, "incomplete", 0, 0, 1),
        *((archive_id, "unreadable", 0, 0, 0) for archive_id in (3, 4, 5, 6)),
        (7, "ok", 0, 0, 1),
    ]


def test_archive_ids_round_trip_through_staged_files(spark):
    contents = {-(2**63): b"a", -1: b"", 0: b"c", 2**63 - 1: b"d"}
    archives_df = read_zip_files(
        spark, stage_zip_files(create_archives_df(spark, contents))
    )
    assert {
        row.archive_id: bytes(row.content) for row in archives_df.collect()
    } == contents


def test_dated_files_are_ordered_by_date_and_duplicate_ids_are_rejected(
    spark, tmp_path
):
    (source_dir := tmp_path / "in").mkdir()
    for day in ("2021-01-05", "2021-02-05"):
        (source_dir / f"{day}.zip").write_bytes(
            build_zip([("ratings.dat", "1::2::3::4"), ("movies.dat", f"2::{day}::A")])
        )
    ratings_df = ingest.load_archives(spark, str(source_dir), str(tmp_path / "out"))
    assert rows_of(ratings_df.select("archive_id", "title")) == [
        (20210105, "2021-02-05"),
        (20210205, "2021-02-05"),
    ]
    (source_dir / "resent-20210105.zip").write_bytes(b"")
    with pytest.raises(ValueError, match="both 2021-01-05.zip and resent-20210105.zip"):
        read_zip_files(spark, str(source_dir))


def test_large_archive_is_split_across_partitions(spark):
    raw_lines = [f"{i}::é{i}::4::{i}" for i in range(300_000)]
    archives_df = create_archives_df(
        spark, {1: build_zip([("ratings.dat", "\r\n".join(raw_lines))])}
    )
    lines_df = UnpackedArchives.of_table(archives_df).lines(RATINGS_MEMBER)
    sorted_lines = lines_df.toArrow().sort_by("line_no")
    assert sorted_lines["line"].to_pylist() == raw_lines
    assert sorted_lines["line_no"].to_pylist() == list(range(1, len(raw_lines) + 1))
    assert largest_partition_fraction(lines_df) < 0.4


def test_archive_ingestion_matches_parsing_extracted_lines(spark, small_data, unzipped):
    lineage_cols = f"line_id // {LINES_PER_ARCHIVE} AS archive_id, line_id % {LINES_PER_ARCHIVE} AS line_no"
    ratings_sql = f"""WITH {ingestion_sql.LINES_SPLIT_CTES} SELECT {lineage_cols}, user_id, movie_id, rating, ts, title, genres
        FROM ({ingestion_sql.INGEST_RATING_LINES})
        LEFT JOIN (SELECT * EXCLUDE (line_id) FROM catalogue) USING (movie_id)"""
    assert_same_rows(
        ingestion.ingest_archives(spark, small_data),
        unzipped.sql(ratings_sql).to_arrow_table(),
    )
    expected_lines = unzipped.sql(
        f"SELECT {lineage_cols}, line FROM rating_lines"
    ).to_arrow_table()
    assert_same_rows(
        exploration.archived_rating_lines(spark, small_data), expected_lines
    )


def test_streaming_ledger_matches_batch_ledger(spark, medium_data):
    batch_ledger_df = UnpackedArchives.of_table(
        read_table(spark, medium_data, "rating_archives")
    ).ledger()
    assert_same_rows(
        streams.stream_ingest_archives(spark, medium_data), batch_ledger_df
    )


def test_archive_validation_matches_validation_of_extracted_lines(
    spark, small_data, unzipped
):
    expected = unzipped.sql(fitting_sql.VALIDATION_OF_LINES).to_arrow_table()
    assert_same_rows(fitting.validate_from_archives(spark, small_data), expected)


def test_metrics_are_null_without_archives(spark, empty_data):
    assert rows_of(fitting.validate_from_archives(spark, empty_data)) == [
        (0, 0, None, None, None)
    ]
    assert rows_of(tuning.tune_from_archives(spark, empty_data)) == [
        (0, 0, *[None] * 6)
    ]
