"""Test that each built-in query with a reference SQL statement returns the same rows as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from halfstar.plans.catalog import get_all_queries
from tests.support import assert_same_rows, connect

QUERIES = get_all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Together, these queries cover every operator with special handling for hot keys, nulls or extreme values.
EDGE_CASE_QUERIES = """
    audit_ratings holdout_overlap time_features explode_genres holdout_with_repair tuning_subset
    predict_holdout_as_coded score_with_saved_model fold_in_new_users backfit_biases tune_all
    cross_validate_movie_penalty ranking_quality yearly_backtest smoothed_trend age_rating_correlation
    rating_graph_components recommend_unseen_movies neighbour_predictions merge_rating_feed merge_movie_updates
    refresh_movie_bias stream_current_ratings stream_trending_movies stream_rating_sessions stream_daily_rmse
    stream_request_outcomes point_in_time_biases evaluate_recommendations holdout_genre_matrix ingest_plain_files
    stream_silent_users stream_current_ratings_replay stream_retrain_and_serve_versions ratings_known_at_request
    next_rating_after_request catalogue_at_request prediction_intervals user_errors_from_buckets
    publish_recommendation_changes
""".split()

# These queries branch or compute values outside Spark, and that logic must handle empty input.
EMPTY_INPUT_QUERIES = """
    audit_ratings stratified_split train_and_save_model rmse_by_stage tune_all tune_refit_validate
    tune_movie_user_jointly cross_validate_movie_penalty yearly_backtest rating_summary age_rating_correlation
    genre_profile rating_graph_components recommend_unseen_movies similar_movies prepare_snapshot stream_movie_bias
    retrain_and_promote holdout_genre_matrix evaluate_recommendations stream_silent_users
    stream_retrain_and_serve_versions ratings_known_at_request prediction_intervals predict_from_buckets
""".split()

CASES = [
    *(("small_data", name) for name in SQL),
    *(("awkward_data", name) for name in EDGE_CASE_QUERIES),
    *(("empty_data", name) for name in EMPTY_INPUT_QUERIES),
]

connection = cache(connect)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Small queries mostly wait, so they run concurrently.

    Automatic broadcast joins are disabled for the edge-case dataset to mimic large tables on a cluster.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in selected_cases:
        data, name = case["data"], case["name"]
        session = no_broadcast_session if data == "awkward_data" else spark
        futures[data, name] = pool.submit(
            run_query, name, session, request.getfixturevalue(data)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_sql(request, results, data, name):
    expected = connection(request.getfixturevalue(data)).sql(SQL[name]).to_arrow_table()
    assert_same_rows(results[data, name].result(), expected)


def test_movies_worst_first_sorts_by_ascending_average_rating(spark, small_data):
    sort_keys = [
        (row.avg_rating, row.movie_id)
        for row in QUERIES["movies_worst_first"](spark, small_data).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
