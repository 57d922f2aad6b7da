"""Tests that task sizes stay bounded during fitting when ratings are skewed by movie or user."""

import pytest

from halfstar.model import user_tiles
from halfstar.model.user_tiles import UserTiles
from halfstar.plans import exploration, fitting, reports
from halfstar.plans.exploration_sql import TRAINING_GENRE_BIASES
from halfstar.plans.fitting_sql import GENRE_BIAS, USER_GENRE_EFFECT
from halfstar.plans.reports_sql import GENRE_PROFILE
from halfstar.sources import scratch
from tests.support import (
    assert_same_rows,
    connect,
    largest_partition_fraction,
    write_data_folder,
)

GENRE_LISTS = ["Spy", "Spy|Farce", "Farce|Farce|Féerie", "", None]
CATALOGUE = [
    (movie_id, f"Title ({1950 + movie_id % 50})", GENRE_LISTS[movie_id % 5])
    for movie_id in range(3000)
]


@pytest.fixture(scope="module")
def popular_movie(tmp_path_factory):
    """Dataset where movie 0 has 1/40 of the ratings: negligible for the session's 8 tasks, but a hot key for 40."""
    ratings = [
        (i // 10, i if i % 40 else 0, 0.5 + i % 19 / 4, i) for i in range(80_000)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("popular"), ratings=ratings, movies=CATALOGUE
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [(fitting.genre_bias, GENRE_BIAS), (reports.genre_profile, GENRE_PROFILE)],
)
def test_join_spreads_hot_movie_across_partitions(
    spark, popular_movie, monkeypatch, no_broadcast, query, sql
):
    joined_dfs = []
    original_dealing = UserTiles.dealing
    monkeypatch.setattr(user_tiles, "_BUCKET_RATINGS", 2000)
    monkeypatch.setattr(
        UserTiles,
        "dealing",
        lambda df, *args: joined_dfs.append(df) or original_dealing(df, *args),
    )
    assert_same_rows(
        query(spark, popular_movie), connect(popular_movie).sql(sql).to_arrow_table()
    )
    assert largest_partition_fraction(joined_dfs[0]) < 1.5 / 40


@pytest.fixture(scope="module")
def busy_user(tmp_path_factory):
    """Dataset where user -1 has a third of the ratings, some for movies missing from the catalogue."""
    pairs = [(i // 9, i % 25) if i % 3 else (-1, i // 2) for i in range(9000)]
    ratings = [(*pair, 0.5 + i % 19 / 4, i) for i, pair in enumerate(pairs)]
    return write_data_folder(
        tmp_path_factory.mktemp("busy"), ratings=ratings, movies=CATALOGUE
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (exploration.training_genre_biases, TRAINING_GENRE_BIASES),
        (fitting.user_genre_effect, USER_GENRE_EFFECT),
    ],
)
def test_user_totals_are_materialized_only_for_hot_user(
    spark, busy_user, monkeypatch, no_broadcast, query, sql
):
    stored_dfs, original_write = [], scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda *args: stored_dfs.append(original_write(*args)) or stored_dfs[-1],
    )
    assert_same_rows(
        query(spark, busy_user), connect(busy_user).sql(sql).to_arrow_table()
    )
    (user_totals_df,) = (df for df in stored_dfs if "user_total" in df.columns)
    assert [row.user_id for row in user_totals_df.collect()] == [-1]
