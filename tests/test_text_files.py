"""Tests for loading '::'-delimited files. The malformed lines are synthetic."""

import pytest

from halfstar.jobs import ingest, snapshot
from halfstar.sources.delimited import read_lines, read_numbered_lines
from halfstar.sources.replay import stage_numbered_text_files
from halfstar.sources.tables import LINES_SCHEMA, create_small_table
from tests.support import rows_of


def write_files(folder, **texts):
    folder.mkdir()
    for name, text in texts.items():
        (folder / f"{name}.dat").write_bytes(text.encode())
    return str(folder)


def test_lines_are_numbered_in_reading_order_across_files_and_splits(spark, tmp_path):
    first_file_lines = [f"line {i}" for i in range(2000)]
    input_dir = write_files(
        tmp_path / "in", b="x\r\n\r\ny", a="\n".join(first_file_lines) + "\n", empty=""
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = rows_of(read_lines(spark, input_dir).drop("file_name"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == list(enumerate([*first_file_lines, "x", "", "y"], start=1))


def test_numbered_text_files_round_trip_losslessly(spark):
    texts = ["", " ", "a\tb", "a\nb", "a\r", "100%0A%25", "\ufeffé🎬"]
    lines_df = create_small_table(
        spark, [(7 * i - 9, "f", text) for i, text in enumerate(texts)], LINES_SCHEMA
    )
    reloaded_df = read_numbered_lines(spark, stage_numbered_text_files(lines_df))
    assert rows_of(reloaded_df.drop("file_name")) == rows_of(lines_df.drop("file_name"))


def test_every_rating_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        a='1::2::3.5::4\n\n1::2::3\n"1"::NA:: 4 ::\n1::2::3::4::5\n1:::2::3::4',
    )
    ratings_df = ingest.load_rating_files(spark, input_dir, str(tmp_path / "out"))
    assert rows_of(ratings_df) == [
        (1, 1, 2, 3.5, 4),
        (4, None, None, 4.0, None),
        (6, 1, None, 3.0, 4),
    ]
    malformed_df = spark.read.parquet(str(tmp_path / "out/malformed_lines")).select(
        "line_id", "reason"
    )
    assert rows_of(malformed_df) == [
        (2, "blank line"),
        (3, "3 fields instead of 4"),
        (5, "5 fields instead of 4"),
    ]


def test_titles_are_preserved_and_invalid_ids_are_reported(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", a='1::a: b::c::d\n 1 ::"É", the \nx::y::z\n\n'
    )
    movies_df = ingest.load_movie_files(spark, input_dir, str(tmp_path / "out"))
    assert rows_of(movies_df) == [
        (1, 1, "a: b", "c::d"),
        (2, 1, '"É", the ', ""),
        (3, None, "y", "z"),
        (4, None, "", ""),
    ]
    id_problems_df = spark.read.parquet(str(tmp_path / "out/id_problems"))
    assert rows_of(id_problems_df) == [
        (None, 2, 3, 4, "unparsable id"),
        (1, 2, 1, 2, "repeated id"),
    ]


def test_partial_snapshot_is_completed_and_complete_snapshot_is_restored(
    spark, tmp_path, monkeypatch
):
    lines = [
        f"{user_id}::{movie_id}::{1 + user_id % 5}::9"
        for user_id in range(10)
        for movie_id in range(8)
    ]
    ratings_dir = write_files(
        tmp_path / "ratings", a="\n".join([*lines, "1::1::99::10", "torn"])
    )
    movies_dir = write_files(tmp_path / "movies", a="1::Old::Spy\n1::Néw (2000)::")
    snapshot_dir = str(tmp_path / "snapshot")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshot, "split_holdout", raise_interrupted)
        snapshot.prepare_snapshot(spark, ratings_dir, movies_dir, snapshot_dir)
    with pytest.raises(FileNotFoundError, match="not a finished snapshot"):
        snapshot.restore_snapshot(spark, snapshot_dir)

    snapshot.prepare_snapshot(spark, ratings_dir, movies_dir, snapshot_dir)
    restored = snapshot.prepare_snapshot(
        spark, ratings_dir, movies_dir, snapshot_dir, read=raise_interrupted
    )
    assert restored.ratings.count() + restored.holdout_ratings.count() == len(lines)
    assert rows_of(restored.ratings.select("title", "genres").distinct()) == [
        (None, None),
        ("Néw (2000)", ""),
    ]
    assert rows_of(
        spark.read.parquet(f"{snapshot_dir}/invalid_ratings").select("reason")
    ) == [("rating off the scale",)]
    assert rows_of(
        spark.read.parquet(f"{snapshot_dir}/malformed_lines").select("line")
    ) == [("torn",)]
