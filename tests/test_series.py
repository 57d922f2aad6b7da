"""Test that versions sharing a bucketed layout match independent fits and that jobs bucket their ratings once."""

import pytest

from halfstar import TrainingSet
from halfstar.model.series import TrainingSeries
from halfstar.plans import fitting, fitting_sql
from halfstar.plans.dataset import Dataset
from halfstar.sources.buckets import BucketSpec
from halfstar.sources.scratch import store
from halfstar.sources.tables import (
    FEED_DELIVERIES_SCHEMA,
    MOVIES_SCHEMA,
    REQUEST_DELIVERIES_SCHEMA,
    create_small_table,
)
from halfstar.streaming.job import starting_with
from halfstar.streaming.versions import VersionedScoring
from tests.support import assert_same_rows, connect, rows_of, write_data_folder

CATALOGUE = [
    (movie, f"Title ({1950 + movie})", ["Spy", "Spy|Farce", "", None][movie % 4])
    for movie in range(20)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("series"),
        ratings=[(n % 11, n % 23, 1 + n % 9 / 2, n) for n in range(60)],
        rating_feed=[
            (n, n % 13, n % 23, 1 + n % 7 / 2, 3 * n % 50, n) for n in range(30)
        ],
        holdout_ratings=[(n % 14, n % 17, 1 + n % 5 / 2, n) for n in range(40)],
        movies=CATALOGUE,
        movie_updates=[
            (1, 7, None, None, True, 0),
            (2, 1, "Title (1900)", "Western", False, 0),
        ],
    )


@pytest.fixture
def layouts(monkeypatch, no_broadcast):
    """Record the bucketing key of each bucketed table written during the test."""
    keys, original_write = [], BucketSpec.write
    monkeypatch.setattr(
        BucketSpec,
        "write",
        lambda self, *args, **kwargs: keys.append(self.key)
        or original_write(self, *args, **kwargs),
    )
    return keys


def test_each_version_matches_ratings_and_model_of_independent_fit(spark):
    log_df = spark.range(12_000).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id % 101, 0)) user_id",
        "IF(id % 4 = 0, 1, nullif(id % 29, 0)) movie_id",
        "0.5D * (id % 13) rating",
        "nullif(id % 7, 0) * 100000000 ts",
        "id % 5 since",
    )
    log_df, movies_df = store(log_df), create_small_table(
        spark, CATALOGUE, MOVIES_SCHEMA
    )
    catalogues = {
        1: movies_df,
        3: movies_df.selectExpr("movie_id + 1 AS movie_id", "title", "genres"),
    }
    training_sets = {
        version: TrainingSet.from_log(log_df.filter(f"since <= {version}"), df)
        for version, df in catalogues.items()
    }
    expected_estimates = {
        version: training.fit().estimates().toArrow()
        for version, training in training_sets.items()
    }
    with starting_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        series = TrainingSeries(log_df, catalogues)
        assert series._busy_users == [-1] and not series._busy.isEmpty()
        for version, training in training_sets.items():
            assert_same_rows(series.ratings(version), training.ratings)
            assert_same_rows(
                series[version].fit().estimates(), expected_estimates[version]
            )


def test_versions_due_in_same_batch_share_one_bucketed_layout(
    spark, data_dir, tmp_path, layouts
):
    data = Dataset(spark, data_dir)
    job = VersionedScoring(
        spark, str(tmp_path), data.log, data.movies, start_ts=0, period=10
    )
    requests_df = create_small_table(
        spark, [(n, 1, 1, 0, 10 * n) for n in range(3)], REQUEST_DELIVERIES_SCHEMA
    )
    feed_df = create_small_table(
        spark,
        [(n, n, 99, n, 3.0, 0, 0, 10 * n) for n in range(3)],
        FEED_DELIVERIES_SCHEMA,
    )
    job.apply(store(job.transform(requests_df, feed_df)), 0)
    assert rows_of(job.result().drop("pred")) == [(n, n, 60 + n) for n in range(3)]
    assert layouts.count("tile") == 1


def test_champion_and_challenger_share_one_bucketed_layout(spark, data_dir, layouts):
    expected = connect(data_dir).sql(fitting_sql.RETRAIN_AND_PROMOTE).to_arrow_table()
    assert_same_rows(fitting.retrain_and_promote(spark, data_dir), expected)
    assert layouts.count("tile") == 1
