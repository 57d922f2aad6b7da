"""Test that wide tables and genre profiles infer their genres from the data, regardless of cardinality."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from halfstar.operators.reshape import column_names
from halfstar.plans import exploration, exploration_sql, reports, reports_sql
from tests.support import assert_same_rows, connect, write_data_folder

NUM_GENRES = 5000


@pytest.fixture(scope="module")
def many_genres(tmp_path_factory) -> str:
    """Write a synthetic dataset in which each of 100 movies has 50 unique genres and one shared genre."""
    rng = np.random.default_rng(0)
    movies = [
        (
            n,
            None,
            "|".join(
                [
                    f"common {n % 3}",
                    *(f"g{genre_id}" for genre_id in range(n, NUM_GENRES, 100)),
                ]
            ),
        )
        for n in range(100)
    ]
    ratings = [
        (user, int(n), rng.integers(1, 11) / 2, 0)
        for user in range(60)
        for n in rng.permutation(100)[:20]
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("many_genres"), movies=movies, ratings=ratings
    )


def test_genre_profile_supports_thousands_of_genre_columns(
    spark, many_genres, tmp_path
):
    profile_df = reports.genre_profile(spark, many_genres, str(tmp_path))
    assert_same_rows(
        profile_df, connect(many_genres).sql(reports_sql.GENRE_PROFILE).to_arrow_table()
    )
    genre_biases = (
        pq.read_table(tmp_path / "genre_profile_wide")
        .to_pandas()
        .filter(regex=r"^g\d|^common")
    )
    assert (
        genre_biases.shape == (5, NUM_GENRES + 3)
        and genre_biases.count().sum() == profile_df.count()
    )


def test_pivot_and_means_handle_arbitrary_genre_names(spark, tmp_path):
    movies = [
        (1, None, "Action|Comedy"),
        (2, None, "Drama|drama|"),
        (3, None, None),
        (4, None, "it's `odd`"),
    ]
    ratings = [
        (user, movie, 1 + (user * movie) % 4, 0)
        for user in range(1, 4)
        for movie in range(1, 5)
    ]
    data_dir = write_data_folder(tmp_path, movies=movies, ratings=ratings)
    long_pdf = (
        connect(data_dir)
        .sql(exploration_sql.TRAINING_GENRE_BIASES)
        .df()
        .fillna({"genre": "|"})
    )
    expected = long_pdf.pivot(
        index=["user_id", "movie_id"], columns="genre", values="genre_bias"
    )
    wide_pdf = (
        exploration.wide_genre_biases(spark, data_dir)
        .toPandas()
        .set_index(["user_id", "movie_id"])
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        wide_pdf,
        expected.rename(columns=column_names(expected.columns)),
        check_names=False,
    )
    expected_means = (
        connect(data_dir).sql(exploration_sql.GENRE_COLUMN_MEANS).to_arrow_table()
    )
    assert_same_rows(exploration.genre_column_means(spark, data_dir), expected_means)
