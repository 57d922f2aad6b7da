"""Test delivery streaming jobs with restarts, duplicate events and feed lag."""

from pathlib import Path

import pytest

from halfstar import TrainingSet
from halfstar.functions.dates import SECONDS_PER_WEEK
from halfstar.jobs import streams
from halfstar.sources.tables import (
    FEED_DELIVERIES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    REQUEST_DELIVERIES_SCHEMA,
    create_small_table,
)
from halfstar.streaming.deliveries import DeliveredRatings
from halfstar.streaming.inbox import Inbox, process_all_available, running
from halfstar.streaming.job import ROCKSDB_CONF, starting_with
from halfstar.streaming.silence import InactiveUsers, aggregate_active_intervals
from halfstar.streaming.versions import VersionedScoring
from tests.awkward import FEED_START
from tests.support import rows_of, write_data_folder
from tests.test_streaming import simulate_crash_before_commit, run, send_rows


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with starting_with(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "feed"), FEED_DELIVERIES_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def delivery(
    delivery_id, event_id, user_id, offset_seconds, rating=3.0, movie_id=1, ts=0
):
    return (
        delivery_id,
        event_id,
        user_id,
        movie_id,
        rating,
        ts,
        FEED_START,
        FEED_START + offset_seconds,
    )


def test_timer_opens_inactivity_period_and_next_event_closes_it(spark, feed, output):
    job = InactiveUsers(spark, output)
    with running(job.start(feed.stream())) as queries:

        def send_and_collect(*deliveries):
            send_rows(feed, *deliveries)
            process_all_available(queries)
            return rows_of(job.result())

        assert (
            send_and_collect(
                delivery(1, 1, 7, 0),
                delivery(2, 2, 7, 0),
                delivery(3, 3, 8, SECONDS_PER_WEEK),
            )
            == []
        )
        # A duplicate only advances the watermark. A row exactly at the watermark is not late.
        assert send_and_collect(
            delivery(4, 4, 8, SECONDS_PER_WEEK), delivery(5, 1, 7, SECONDS_PER_WEEK + 1)
        ) == [(7, FEED_START, 2, None)]
        assert send_and_collect(delivery(6, 5, 7, 3 * SECONDS_PER_WEEK)) == [
            (7, FEED_START, 2, FEED_START + 3 * SECONDS_PER_WEEK),
            (8, FEED_START + SECONDS_PER_WEEK, 2, None),
        ]


def test_timers_counts_and_deduplication_state_recover_after_crash(spark, feed, output):
    invalid_first = delivery(3, 2, 8, 1), delivery(2, 2, 8, 1, rating=None)
    send_rows(
        feed,
        delivery(1, 1, 7, 0),
        *invalid_first,
        delivery(4, 3, 7, 101),
        delivery(5, 4, 7, 201),
    )
    closed_period = (7, FEED_START, 1, FEED_START + 101)
    assert rows_of(
        streams.watch_for_silence(spark, feed.folder, output, gap=100, once=True)
    ) == [closed_period]
    send_rows(feed, delivery(6, 1, 9, 250), delivery(7, 5, None, 999))
    simulate_crash_before_commit(InactiveUsers(spark, output, gap=100), feed)
    assert run(InactiveUsers(spark, output, gap=100), feed) == [
        closed_period,
        (7, FEED_START + 201, 3, None),
    ]
    with pytest.raises(ValueError, match="other inputs or settings"):
        InactiveUsers(spark, output, gap=101)


def test_expired_timers_fire_on_restart_without_new_data(spark, feed, output):
    send_rows(feed, delivery(1, 1, 7, 0), delivery(2, 2, 8, SECONDS_PER_WEEK + 1))
    interrupted_job = InactiveUsers(spark, output)
    interrupted_job.required_settings = ROCKSDB_CONF
    assert run(interrupted_job, feed) == []
    assert run(InactiveUsers(spark, output), feed) == [(7, FEED_START, 1, None)]


def test_timer_count_is_bounded_and_users_time_out_independently(spark, feed, output):
    job = InactiveUsers(spark, output, gap=10_000)
    users = range(3000)
    with running(job.start(feed.stream())) as (query,):
        send_rows(feed, *(delivery(user, user, user, user) for user in users))
        process_all_available([query])
        state_operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        assert (
            0
            < sum(
                operator.customMetrics.get("numRegisteredTimers", 0)
                for operator in state_operators
            )
            < 1000
        )
        for offset_seconds, n_inactive in ((11_000, 1000), (12_500, 2500)):
            send_rows(feed, delivery(offset_seconds, offset_seconds, 5, offset_seconds))
            process_all_available([query])
            expected = [
                (n, FEED_START + n, 1, FEED_START + 11_000 if n == 5 else None)
                for n in users[:n_inactive]
            ]
            assert rows_of(job.result()) == expected


def test_hot_user_is_pre_aggregated_before_shuffle(spark):
    events_df = spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, -1, id) AS user_id", "id AS delivered_ts"
    )
    hot_user_intervals = (
        aggregate_active_intervals(events_df, SECONDS_PER_WEEK)
        .filter("user_id = -1")
        .collect()
    )
    assert (
        len(hot_user_intervals) <= 3
        and sum(interval.n_events for interval in hot_user_intervals) == 10_000
    )


def test_duplicates_are_attributed_to_original_event_after_crash(spark, feed, output):
    invalid_delivery = delivery(2, 2, 7, 0, rating=9.0)
    send_rows(
        feed,
        delivery(4, 1, 8, 0, rating=5.0),
        delivery(1, 1, 7, 0),
        invalid_delivery,
        delivery(3, 3, 7, 1, rating=2.0, ts=5),
    )
    assert run(DeliveredRatings(spark, output), feed) == [
        (7, 1, 2.0, 5, 3, FEED_START + 1, 2, 1)
    ]
    send_rows(
        feed,
        delivery(5, 1, 7, 9, rating=1.0, ts=99),
        delivery(6, 1, None, 9),
        delivery(7, 2, 7, 9, ts=99),
    )
    simulate_crash_before_commit(job := DeliveredRatings(spark, output), feed)
    current_df = streams.follow_deliveries(spark, feed.folder, output, once=True)
    assert rows_of(current_df) == [(7, 1, 2.0, 5, 3, FEED_START + 1, 2, 3)]
    assert rows_of(job.quarantine.read()) == [
        (*invalid_delivery, "rating off the scale")
    ]


def test_requests_wait_for_lagging_feed_and_are_scored_exactly_once(
    spark, feed, output, tmp_path
):
    history = [(7, 1, 4.0, 0)]
    movies = [(1, "A (1960)", "Spy")]
    data_dir = write_data_folder(tmp_path / "data", ratings=history, movies=movies)
    tables = create_small_table(spark, history, RATINGS_SCHEMA), create_small_table(
        spark, movies, MOVIES_SCHEMA
    )
    requests = Inbox(spark, str(tmp_path / "requests"), REQUEST_DELIVERIES_SCHEMA)
    send_rows(
        requests,
        *(
            (n, 7, 1, 0, FEED_START + offset)
            for n, offset in enumerate(
                [-5, SECONDS_PER_WEEK - 1, SECONDS_PER_WEEK, 5 * SECONDS_PER_WEEK]
            )
        ),
    )
    send_rows(feed, delivery(1, 1, 8, 0, rating=1.0))
    job = VersionedScoring(spark, output, *tables)
    assert run(job, requests, feed) == [(0, 0, 1, 4.0), (1, 0, 1, 4.0)]
    assert rows_of(job.waiting().select("request_id")) == [(2,), (3,)]

    send_rows(
        feed,
        delivery(2, 1, 9, SECONDS_PER_WEEK - 1, rating=2.0),
        delivery(3, 3, 10, SECONDS_PER_WEEK, rating=5.0),
    )
    simulate_crash_before_commit(job, requests, feed)
    predictions = rows_of(
        streams.serve_versions(
            spark, data_dir, requests.folder, feed.folder, output, feed_ended=True
        )
    )
    assert [prediction[:3] for prediction in predictions] == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 1, 3),
        (3, 5, 4),
    ]
    first_week_model = TrainingSet(
        create_small_table(
            spark, [*history, (8, 1, 1.0, 0), (9, 1, 2.0, 0)], RATINGS_SCHEMA
        ),
        tables[1],
    ).fit()
    assert predictions[2][3] == pytest.approx(
        first_week_model.predict(tables[0]).first().pred
    )
    assert job.models.versions.numbers() == [0, 1, 5] and job.waiting().isEmpty()
    assert not list(Path(output, "models/_drafts").iterdir())
