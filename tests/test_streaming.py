"""Tests for streaming jobs under restarts, late events and duplicates."""

import time
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from halfstar import TrainingSet
from halfstar.jobs import streams
from halfstar.plans.streams import stream_retrain_and_serve
from halfstar.sources.archives import stream_zip_files
from halfstar.sources.tables import (
    FEED_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    REQUESTS_SCHEMA,
    read_table,
    create_small_table,
)
from halfstar.streaming import activity, ingest, serving
from halfstar.streaming.inbox import (
    Inbox,
    process_all_available,
    publish_batches,
    running,
)
from halfstar.streaming.job import deduplicate_within_batches
from tests.awkward import DAY, FEED_START
from tests.support import largest_partition_fraction, rows_of, build_zip


@pytest.fixture
def feed(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "feed"), FEED_SCHEMA)


@pytest.fixture
def requests(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "requests"), REQUESTS_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def send_rows(inbox, *rows):
    publish_batches(
        (inbox, create_small_table(inbox.spark, rows, inbox.schema).coalesce(1))
    )


def run(job, *inboxes):
    with running(
        job.start(*(inbox.stream() for inbox in inboxes), until_caught_up=True)
    ) as queries:
        for query in queries:
            query.awaitTermination()
    return rows_of(job.result())


def simulate_crash_before_commit(job, *inboxes):
    """Fail the job after a micro-batch is written to its tables but before the checkpoint is committed."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException):
        run(job, *inboxes)


def test_hot_event_id_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, -1, id) AS event_id"
    )
    deduplicated_df = deduplicate_within_batches(skewed_df)
    assert deduplicated_df.filter("event_id >= 0").count() == 20_000
    assert 1 <= deduplicated_df.filter("event_id = -1").count() <= 3


def test_current_ratings_count_each_event_once_after_crash(spark, feed, output):
    valid_event = (5, 1, 1, 3.0, 100, 100)
    invalid_event = (6, None, 1, 3.0, 100, 100)
    send_rows(feed, valid_event, invalid_event)
    simulate_crash_before_commit(ingest.CurrentRatings(spark, output), feed)
    send_rows(
        feed,
        valid_event,
        invalid_event,
        (4, 1, 1, 3.0, 100, 200),
        (7, 1, 1, 5.0, 99, 200),
    )
    job = ingest.CurrentRatings(spark, output)
    assert run(job, feed) == [(1, 1, 3.0, 100, 4, 3)]
    assert rows_of(job.quarantine.read()) == [(*invalid_event, "missing user_id")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_event_merges_two_sessions_across_restart(spark, feed, output):
    send_rows(
        feed,
        (1, 1, 1, 1.0, 0, 0),
        (2, 1, 2, 2.0, 3600, 3600),
        (3, 1, 3, 5.0, 5401, 5401),
    )
    assert len(run(activity.RatingSessions(spark, output), feed)) == 3
    send_rows(feed, (4, 1, None, 3.0, 1800, 99 * DAY))
    simulate_crash_before_commit(activity.RatingSessions(spark, output), feed)
    assert run(activity.RatingSessions(spark, output), feed) == [
        (1, 0, 3600, 3, 2.0),
        (1, 5401, 5401, 1, 5.0),
    ]


def test_global_mean_change_updates_bias_of_movie_without_new_events(
    spark, feed, output
):
    send_rows(feed, (1, 1, 1, 5.0, 0, 0))
    assert run(activity.LiveMovieBiases(spark, output, penalty=1), feed) == [
        (1, 1, 5.0, 0.0)
    ]
    send_rows(feed, (1, 1, 1, 5.0, 0, 0), (2, None, 2, 1.0, None, 0))
    simulate_crash_before_commit(
        activity.LiveMovieBiases(spark, output, penalty=1), feed
    )
    assert run(activity.LiveMovieBiases(spark, output, penalty=1), feed) == [
        (1, 1, 3.0, 1.0),
        (2, 1, 3.0, -1.0),
    ]


def test_stored_biases_are_refreshed_while_feed_is_idle(spark, feed, output):
    job = activity.LiveMovieBiases(spark, output, penalty=1, publish_seconds=6)
    with running(job.start(feed.stream())) as queries:
        for event in ((1, 1, 1, 5.0, 0, 0), (2, 1, 2, 1.0, 0, 0)):
            send_rows(feed, event)
            process_all_available(queries)
        deadline = time.monotonic() + 60
        while job.biases.versions.latest() != 1 and time.monotonic() < deadline:
            time.sleep(0.2)
        assert rows_of(job.biases.read()) == [(1, 1, 3.0, 1.0), (2, 1, 3.0, -1.0)]


def test_trending_counts_on_time_events_in_delayed_files_and_stores_late_events_separately(
    spark, feed, output
):
    now = FEED_START
    job = activity.TrendingMovies(spark, output)
    early_event = (1, 1, 1, 4.0, now + DAY, now)
    boundary_event = (3, 1, 1, 2.0, now - DAY, now)
    late_event = (4, 1, 1, 1.0, now - DAY - 1, now)
    for events in (
        [early_event],
        [(2, 1, None, 4.0, now, now)],
        [boundary_event, late_event, early_event],
    ):
        send_rows(feed, *events)
        windows = run(job, feed)
    assert [window[3:] for window in windows] == [(1, 2.0)] * 2 + [(2, 3.0)] * 5 + [
        (1, 4.0)
    ] * 2
    assert str(windows[-1][0]) == "2021-01-02"
    assert rows_of(spark.read.parquet(job.path("late_events"))) == [late_event]
    send_rows(feed, (5, 1, 1, 5.0, now - 10 * DAY, now - 10 * DAY))
    simulate_crash_before_commit(activity.TrendingMovies(spark, output), feed)
    assert [window[3:] for window in run(job, feed)] == [(1, 5.0)] * 7 + [
        window[3:] for window in windows
    ]


def test_outcome_join_handles_late_data_on_either_side(spark, requests, feed, output):
    send_rows(requests, (1, 1, 1, 1000), (2, None, 1, 1000))
    send_rows(feed, (10, 2, 2, 4.0, 500, 500))
    unmatched = [(request_id, None, None, None) for request_id in (1, 2)]
    assert run(serving.RequestOutcomes(spark, output), requests, feed) == unmatched
    send_rows(requests, (3, 2, 2, 500))
    send_rows(
        feed,
        (11, 1, 1, 2.0, 1000 + DAY, 9 * DAY),
        (12, 1, 1, 2.0, 1001 + DAY, 9 * DAY),
        (10, 2, 2, 4.0, 500, 500),
    )
    simulate_crash_before_commit(serving.RequestOutcomes(spark, output), requests, feed)
    outcomes = run(serving.RequestOutcomes(spark, output), requests, feed)
    assert outcomes == [(1, 11, 2.0, DAY), unmatched[1], (3, 10, 4.0, 0)]


def test_outcome_join_spreads_hot_key_across_partitions(spark, output, fixed_tasks):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) user_id", "1L movie_id", "3D rating", "5L ts"
    )
    job = serving.RequestOutcomes(spark, output)
    job.events.append(0, skewed_df.withColumnRenamed("id", "event_id"))
    requests_df = skewed_df.filter("id = user_id").selectExpr(
        "*", "id request_id", "CAST(NULL AS BIGINT) event_id"
    )
    matches_df = job.matches(requests_df, 1)
    assert (
        matches_df.count() == 30_000 and largest_partition_fraction(matches_df) < 0.25
    )


def test_zip_files_are_ingested_exactly_once_on_arrival(spark, tmp_path, output):
    (tmp_path / "landing").mkdir()
    for archive_id in (1, 2):
        (tmp_path / f"landing/delivery-{archive_id}.zip").write_bytes(
            build_zip([("ratings.dat", f"{archive_id}::1::4::0\ntorn")])
        )
        ledger_df = streams.ingest_archives(
            spark, str(tmp_path / "landing"), output, once=True
        )
    assert rows_of(ledger_df) == [
        (1, "incomplete", 1, 1, 0),
        (2, "incomplete", 1, 1, 0),
    ]
    job = ingest.ArchiveIngestion(spark, output)
    assert rows_of(job.ratings.read().select("user_id")) == [(1,), (2,)]
    assert job.quarantine.read().count() == 2

    (tmp_path / "landing/delivery-3.zip").write_bytes(b"")
    (tmp_path / "landing/other-1.zip").write_bytes(
        build_zip([("ratings.dat", "9::1::4::0")])
    )
    landing_source = SimpleNamespace(
        stream=lambda: stream_zip_files(spark, str(tmp_path / "landing"))
    )
    simulate_crash_before_commit(
        ingest.ArchiveIngestion(spark, output, str(tmp_path / "landing")),
        landing_source,
    )
    ledger_df = streams.ingest_archives(
        spark, str(tmp_path / "landing"), output, once=True
    )
    assert (
        rows_of(ledger_df)[2:] == [(3, "unreadable", 0, 0, 0)]
        and job.ratings.read().count() == 2
    )
    assert (1, None, None, "id already taken: other-1.zip") in rows_of(
        job.quarantine.read()
    )


def test_daily_errors_recover_from_crash_and_single_event_does_not_trigger_refit(
    spark, feed, tmp_path, output
):
    models_dir = str(tmp_path / "models")
    retraining_job = serving.Retraining(
        spark,
        str(tmp_path / "retraining"),
        models_dir,
        create_small_table(spark, [], MOVIES_SCHEMA),
    )
    retraining_job.begin_with(
        create_small_table(spark, [(1, 1, 3.0, 0)], RATINGS_SCHEMA)
    )
    send_rows(feed, (1, 2, 2, 5.0, 0, 0))
    simulate_crash_before_commit(serving.DailyErrors(spark, output, models_dir), feed)
    assert [
        row[1:] for row in run(serving.DailyErrors(spark, output, models_dir), feed)
    ] == [(1, 0, 2.0, False)]

    run(retraining_job, feed)
    assert retraining_job.models.versions.numbers() == [0]
    send_rows(feed, (2, 3, 3, 1.0, DAY, DAY))
    run(retraining_job, feed)
    assert (
        retraining_job.models.versions.numbers() == [0, 2]
        and retraining_job.models.load().n == 3
    )


def test_requests_are_scored_with_point_in_time_model_after_crash(
    spark, requests, feed, tmp_path
):
    movies_df = create_small_table(spark, [(1, "One (1999)", "Spy")], MOVIES_SCHEMA)
    initial_ratings = [(1, 1, 1.0, 0), (2, 2, 2.0, 0)]
    new_ratings = [(1, 1, 5.0, 9), (3, 1, 5.0, 9)]
    models_dir = str(tmp_path / "models")
    scoring_job = serving.RequestScoring(spark, str(tmp_path / "scoring"), models_dir)

    def create_retraining_job():
        job = serving.Retraining(
            spark, str(tmp_path / "retraining"), models_dir, movies_df, refit_seconds=0
        )
        job.begin_with(create_small_table(spark, initial_ratings, RATINGS_SCHEMA))
        return job

    def predict_in_batch(ratings):
        model = TrainingSet.from_log(
            create_small_table(spark, ratings, RATINGS_SCHEMA), movies_df
        ).fit()
        return pytest.approx(
            model.predict(create_small_table(spark, [(0, 3, 1, 0)], REQUESTS_SCHEMA))
            .first()
            .pred
        )

    initial_job = create_retraining_job()
    send_rows(requests, (1, 3, 1, 0))
    simulate_crash_before_commit(
        serving.RequestScoring(spark, scoring_job.output, models_dir), requests
    )
    send_rows(
        feed, *((event_id, *rating, 9) for event_id, rating in enumerate(new_ratings))
    )
    simulate_crash_before_commit(initial_job, feed)
    run(create_retraining_job(), feed)
    send_rows(requests, (2, 3, 1, 0))
    predictions = [
        (pred, known_user, version)
        for _, pred, _, known_user, _, version in run(scoring_job, requests)
    ]
    assert predictions == [
        (predict_in_batch(initial_ratings), False, 0),
        (predict_in_batch(initial_ratings + new_ratings), True, 1),
    ]


def test_replay_with_retraining_scores_every_request_without_lookahead(
    spark, small_data
):
    requests_df = read_table(spark, small_data, "score_requests")
    scored_df = (
        stream_retrain_and_serve(spark, small_data)
        .dropna()
        .join(requests_df, "request_id")
    )
    scored_rows = rows_of(scored_df.select("ts", "model_version"))
    versions = [version for _, version in scored_rows]
    assert len(scored_rows) == requests_df.count()
    assert versions == sorted(versions) and set(versions) == {0, 1, 2}
