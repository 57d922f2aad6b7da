"""Test that writes are atomic, batches are idempotent and interrupted jobs can resume."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from halfstar import ModelRegistry
from halfstar.jobs import ingest, merges, promotion, report
from halfstar.plans import evaluation_sql, reports_sql, tuning_sql
from halfstar.sources import scratch
from halfstar.sources.batches import AppendTable, OverwriteTable, UpsertTable
from halfstar.sources.outputs import OutputFolder, publish
from halfstar.sources.tables import (
    FEED_SCHEMA,
    MOVIE_UPDATES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    create_small_table,
)
from tests.support import (
    assert_same_rows,
    connect,
    physical_plan,
    rows_of,
    write_data_folder,
)


def stop(*_):
    raise InterruptedError


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stop"))
            ),
            path,
        )
    assert not list(tmp_path.rglob("*.parquet")) and not Path(path).exists()
    publish(spark.range(2), path)
    with pytest.raises(FileExistsError):
        publish(spark.range(5), path)
    assert spark.read.parquet(path).count() == 2


def test_output_folder_reuses_tables_only_for_same_inputs_and_settings(spark, tmp_path):
    input_path = tmp_path / "input"
    output_dir = str(tmp_path / "out")
    input_path.write_text("a")
    OutputFolder(spark, output_dir, [input_path], seed=1).table(
        "numbers", lambda: spark.range(3)
    )
    assert (
        OutputFolder(spark, output_dir, [input_path], seed=1)
        .table("numbers", stop)
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="other inputs or settings"):
        OutputFolder(spark, output_dir, [input_path], seed=2)
    input_path.write_text("b")
    with pytest.raises(ValueError, match="other inputs or settings"):
        OutputFolder(spark, output_dir, [input_path], seed=1)


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.store(spark.range(1)))
    with scratch.scope(spark):
        scoped_file = get_first_input_file(scratch.store(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_batches_are_idempotent_before_and_after_compaction(spark, tmp_path):
    schema = "key bigint, n bigint"
    sums_table = UpsertTable(spark, str(tmp_path / "sums"), schema, ["key"], add_up)
    log_table = AppendTable(spark, str(tmp_path / "log"), schema)
    assert sums_table.read().isEmpty() and log_table.read().isEmpty()
    for batch_id, num_keys in [
        (0, 20_000),
        (1, 2),
        (1, 2),
        (2, 20_000),
        (3, 1),
        (2, 20_000),
    ]:
        batch_df = spark.range(num_keys).select(
            col("id").alias("key"), lit(1).cast("long").alias("n")
        )
        sums_table.upsert(batch_id, batch_df)
        log_table.append(batch_id, batch_df)
    assert sums_table.bases.numbers() == [0, 2]
    assert rows_of(sums_table.read().filter("key < 3")) == [(0, 4), (1, 3), (2, 2)]
    assert log_table.read().count() == 40_003
    with pytest.raises(ValueError, match="before batch 4"):
        sums_table.upsert(5, batch_df)


def test_read_after_small_upsert_does_not_shuffle_large_base(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    sums_table = UpsertTable(
        session, str(tmp_path), "key bigint, n bigint", ["key"], add_up
    )
    sums_table.upsert(0, session.range(20_000).selectExpr("id AS key", "1L AS n"))
    sums_table.upsert(
        1, create_small_table(session, [(-1, 5), (1, 5)], sums_table.schema)
    )
    assert "BroadcastHashJoin LeftAnti" in physical_plan(sums_table.read())
    assert rows_of(sums_table.read()) == [
        (-1, 5),
        (0, 1),
        (1, 6),
        *((key, 1) for key in range(2, 20_000)),
    ]


def test_ratings_merge_is_idempotent_and_quarantines_invalid_events(spark, tmp_path):
    history_df = create_small_table(
        spark, [(1, 1, 3.0, 10), (1, 2, 3.0, None), (1, 3, 3.0, 10)], RATINGS_SCHEMA
    )
    events = [
        (1, 1, 1, 5.0, 9, 50),
        (2, 1, 2, 1.0, -5, 50),
        (3, 1, 3, 99.0, 20, 50),
        (4, 2, 1, 2.0, None, 50),
    ]
    events.append((5, 1, 3, 3.0, 10, 50))
    for _ in range(2):
        table = merges.RatingsTable(spark, str(tmp_path))
        table.begin_with(history_df)
        table.merge(1, create_small_table(spark, events, FEED_SCHEMA))
    assert rows_of(table.current()) == [
        (1, 1, 3.0, 10, "kept"),
        (1, 2, 1.0, -5, "updated"),
        (1, 3, 3.0, 10, "kept"),
        (2, 1, 2.0, None, "inserted"),
    ]
    assert rows_of(table.quarantine.read().select("event_id", "reason")) == [
        (3, "rating off the scale")
    ]


def test_out_of_order_update_does_not_restore_deleted_movie(spark, tmp_path):
    table = merges.CatalogueTable(spark, str(tmp_path))
    table.begin_with(
        create_small_table(spark, [(1, "One", "Spy"), (2, "Two", "Spy")], MOVIES_SCHEMA)
    )
    table.merge(
        1,
        create_small_table(spark, [(1, 1, None, None, True, 20)], MOVIE_UPDATES_SCHEMA),
    )
    table.merge(
        2,
        create_small_table(
            spark,
            [(2, 1, "Late", "Spy", False, 10), (3, 2, None, "", False, -9)],
            MOVIE_UPDATES_SCHEMA,
        ),
    )
    assert rows_of(table.current()) == [(2, None, "", 3)]


def test_retried_refresh_applies_feed_exactly_once(spark, tmp_path, monkeypatch):
    table = merges.MovieEffectsTable(spark, str(tmp_path), penalty=0)
    table.begin_with(
        create_small_table(spark, [(1, 1, 1.0, 5), (2, 1, 3.0, 5)], RATINGS_SCHEMA)
    )
    feed_df = create_small_table(
        spark, [(1, 1, 5.0, 6), (2, 1, 0.5, 4), (1, 2, 1.0, 6)], RATINGS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table.totals, "upsert", stop)
        table.refresh(feed_df)
    table.refresh(feed_df)
    assert rows_of(table.before_and_after()) == [
        (1, 2, 0.0, 2, 1.0),
        (2, 0, None, 1, -2.0),
    ]


def test_resumed_report_recomputes_only_unfinished_tables(
    spark, small_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report, "showcase", stop)
        report.publish_report(spark, small_data, str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    row_counts = dict(rows_of(report.publish_report(spark, small_data, str(tmp_path))))
    assert {
        path.parent.name for path in existing_files ^ set(tmp_path.rglob("*.parquet"))
    } == {"half_star_predictions"}
    assert len(row_counts) == 9 and (
        row_counts["half_star_predictions"],
        row_counts["tune_all"],
    ) == (20, 4)
    statements = vars(reports_sql) | vars(tuning_sql) | vars(evaluation_sql)
    for name in row_counts:
        expected = connect(small_data).sql(statements[name.upper()]).to_arrow_table()
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_overwrite_table_expires_only_versions_from_current_run(spark, tmp_path):
    OverwriteTable(spark, str(tmp_path), "id bigint").replace(0, spark.range(0))
    table = OverwriteTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        table.replace(batch_id, spark.range(batch_id))
    assert table.versions.numbers() == [0, 3, 4] and table.read().count() == 4


def test_cleaning_quarantines_each_invalid_row_with_its_reason(spark, tmp_path):
    rows = [(None, 1, 3.0, 0), (1, 1, None, 0), (1, 1, 3.0, 0), (1, 1, 9.0, 1)]
    ingest.clean_rating_log(
        spark,
        f"{write_data_folder(tmp_path, ratings=rows)}/ratings.parquet",
        str(tmp_path / "out"),
    )
    expected = [
        (*rows[0], "missing user_id"),
        (*rows[1], "missing rating"),
        (*rows[3], "rating off the scale"),
    ]
    assert (
        rows_of(spark.read.parquet(str(tmp_path / "out/invalid_ratings"))) == expected
    )


def test_interrupted_promotion_keeps_champion_and_retries_promote_once(
    spark, tmp_path, monkeypatch
):
    tables = {
        "ratings": [(1, 1, 1.0, 0)],
        "rating_feed": [(1, 2, 1, 5.0, 9, 9)],
        "holdout_ratings": [(3, 1, 4.0, 0)],
    }
    data_dir = write_data_folder(tmp_path, **tables)
    models_dir = str(tmp_path / "models")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(promotion, "overall_error", stop)
        promotion.retrain_and_promote(spark, data_dir, models_dir)
    assert ModelRegistry(spark, models_dir).load().mu == 1
    for _ in range(2):
        comparison = rows_of(promotion.retrain_and_promote(spark, data_dir, models_dir))
        assert comparison == [
            ("challenger", 2, 1, 1.0, False, True),
            ("champion", 1, 1, 3.0, False, False),
        ]
    assert (
        ModelRegistry(spark, models_dir).load().mu == 3
        and ModelRegistry(spark, models_dir).latest_version() == 1
    )
