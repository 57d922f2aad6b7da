"""Test that bucketing a snapshot by user avoids downstream shuffles and that hot users do not skew the buckets."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.jobs.bucketed import BucketedSnapshot, bucket_snapshot, score_snapshot
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR
from halfstar.plans import evaluation_sql, fitting_sql
from halfstar.sources.buckets import UserBuckets
from tests.support import assert_same_rows, connect, physical_plan, write_data_folder

HOT_USER_ID = -1


def shuffle_keys(df):
    return re.findall(r"hashpartitioning\((\w+)", physical_plan(df))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a skewed dataset in which one user has a third of all ratings."""
    ratings = [
        (HOT_USER_ID if i % 3 == 0 else i % 1999, i % 9001, 1 + i % 9 / 2, i * 40_000)
        for i in range(30_000)
    ]
    movies = [
        (i, f"Film ({1950 + i % 40})", ["Spy", "Spy|Farce", None][i % 3])
        for i in range(8000)
    ]
    path = tmp_path_factory.mktemp("busy")
    return write_data_folder(
        path, ratings=ratings[3000:], holdout_ratings=ratings[:3000], movies=movies
    )


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Return the path of a snapshot that was resumed after its first attempt failed before model fitting."""
    snapshot_dir = str(tmp_path_factory.mktemp("bucketed") / "a folder's name")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TrainingSet, "fit")
        bucket_snapshot(spark, data_dir, snapshot_dir, buckets=4)
    files_before_retry = sorted(Path(snapshot_dir, "ratings").rglob("*.parquet"))
    bucket_snapshot(spark, data_dir, snapshot_dir, buckets=4)
    assert files_before_retry and files_before_retry == sorted(
        Path(snapshot_dir, "ratings").rglob("*.parquet")
    )
    return snapshot_dir


def test_hot_user_is_isolated_and_buckets_are_balanced(spark, folder):
    assert (
        UserBuckets(spark, folder).busy_users == [HOT_USER_ID]
        and spark.catalog.listTables() == []
    )
    bucket_sizes = [
        pq.read_metadata(file).num_rows
        for file in Path(folder, "ratings/regular").glob("*.parquet")
    ]
    assert len(bucket_sizes) == 4 and max(bucket_sizes) < 1.2 * min(bucket_sizes)


def test_scoring_without_broadcast_does_not_shuffle_by_user(
    spark, folder, no_broadcast
):
    predictions_df = BucketedSnapshot(spark, folder).holdout_predictions()
    assert set(shuffle_keys(predictions_df)) == {"movie_id"}
    assert physical_plan(predictions_df).count("Bucketed: true") == 2


def test_aggregations_by_user_and_by_pair_do_not_shuffle(spark, folder):
    snapshot = BucketedSnapshot(spark, folder)
    assert (
        shuffle_keys(
            snapshot.predict(snapshot.ratings).regular.groupBy("user_id").avg("pred")
        )
        == []
    )
    assert shuffle_keys(snapshot.ratings.regular.groupBy(*PAIR).count()) == []


def test_bucketed_scoring_in_new_session_matches_reference_sql(
    spark, data_dir, folder, tmp_path
):
    (session := spark.newSession()).conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    )
    errors_df = score_snapshot(session, folder, str(tmp_path))
    run_reference_sql = connect(data_dir).sql
    assert_same_rows(
        errors_df,
        run_reference_sql(evaluation_sql.USER_ERRORS_FROM_BUCKETS).to_arrow_table(),
    )
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert_same_rows(
        predictions_df, run_reference_sql(fitting_sql.PREDICT_HOLDOUT).to_arrow_table()
    )
