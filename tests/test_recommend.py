"""Force the recommenders' large-scale code paths on small tables and compare with brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    sin,
    size,
    spark_partition_id,
)

from halfstar.plans import fitting_sql, recommendations_sql
from halfstar.plans.dataset import Dataset
from halfstar.recommend import similar_movies
from halfstar.recommend.similar_movies import (
    StripPartitioner,
    find_similar_movies,
    compute_residuals,
)
from halfstar.recommend.top_movies import recommend_unrated_movies
from halfstar.sources.scratch import store
from halfstar.sources.tables import create_small_table
from tests.support import assert_same_rows, connect, rows_of, write_data_folder


def normalized_taste_vectors(data_dir):
    biases = connect(data_dir).sql(fitting_sql.GENRE_BIAS).df().fillna({"genre": "|"})
    taste_vectors = biases.pivot(
        index="user_id", columns="genre", values="genre_bias"
    ).fillna(0)
    return taste_vectors.div(np.linalg.norm(taste_vectors, axis=1), axis=0)


def create_users_df(spark, taste_vectors):
    rows = [
        (user_id, 20, ["a", "b"], list(vector))
        for user_id, vector in enumerate(taste_vectors)
    ]
    schema = "user_id bigint, user_n bigint, rated_genres array<string>, genre_biases array<double>"
    return create_small_table(spark, rows, schema)


@pytest.mark.parametrize("page_size", [3, 15], ids=["no list full", "most lists full"])
def test_paginated_recommendations_match_sql(spark, awkward_data, page_size):
    data = Dataset(spark, awkward_data)
    expected = (
        connect(awkward_data)
        .sql(recommendations_sql.RECOMMEND_UNSEEN_MOVIES)
        .to_arrow_table()
    )
    assert_same_rows(
        recommend_unrated_movies(
            data.model, data.clean, data.movies, 2021, page_size=page_size
        ),
        expected,
    )


def test_recommends_lower_ranked_movies_when_top_of_genre_is_already_rated(
    spark, tmp_path
):
    movies = [
        (movie_id, None, "Spy" if movie_id % 4 else "Farce") for movie_id in range(150)
    ]
    rated_by_user = {user_id: range(150 - user_id**2, 150) for user_id in range(1, 13)}
    ratings = [
        (user_id, n, 0.5 + n / 34, 0)
        for user_id, movie_ids in rated_by_user.items()
        for n in movie_ids
    ]
    data = Dataset(spark, write_data_folder(tmp_path, movies=movies, ratings=ratings))
    expected = (
        connect(data.data_dir)
        .sql(recommendations_sql.RECOMMEND_UNSEEN_MOVIES)
        .to_arrow_table()
    )
    assert_same_rows(
        recommend_unrated_movies(
            data.model, data.clean, data.movies, 2021, page_size=5
        ),
        expected,
    )


@pytest.mark.parametrize("popular_raters", [0, 40], ids=["all popular", "some popular"])
def test_similar_movies_match_sql_when_raters_are_split_across_tasks(
    spark, small_data, popular_raters
):
    similar_df = find_similar_movies(
        compute_residuals(Dataset(spark, small_data).plain_training),
        popular_raters=popular_raters,
    )
    assert_same_rows(
        similar_df,
        connect(small_data).sql(recommendations_sql.SIMILAR_MOVIES).to_arrow_table(),
    )


def test_similar_movies_match_sql_with_many_blocks_bands_and_chunks(
    spark, small_data, monkeypatch, no_broadcast
):
    for constant_name in (
        "_STRIP_RATINGS",
        "_COPIES_PER_PIECE",
        "_RATERS_PER_PIECE",
        "_PRODUCTS_PER_STEP",
    ):
        monkeypatch.setattr(similar_movies, constant_name, 64)
    residuals = compute_residuals(Dataset(spark, small_data).plain_training)
    assert StripPartitioner(residuals, blocks=20).bands > 4
    similar_df = find_similar_movies(residuals, popular_raters=60, blocks=20)
    assert_same_rows(
        similar_df,
        connect(small_data).sql(recommendations_sql.SIMILAR_MOVIES).to_arrow_table(),
    )


def test_five_heavy_users_do_not_skew_tasks_across_500_blocks(spark, fixed_tasks):
    heavy_users_df = spark.range(5 * 2000).selectExpr(
        "-1 - id % 5 user_id", "id DIV 5 movie_id"
    )
    light_users_df = spark.range(20_000).selectExpr(
        "id DIV 20 user_id", "id * 7 % 2000 movie_id"
    )
    residuals = store(
        heavy_users_df.union(light_users_df).withColumn(
            "residual", sin(F.hash("user_id", "movie_id"))
        )
    )
    partitioner = StripPartitioner(residuals, blocks=500)
    size_cols = [size(side).alias(side) for side in ("own", "partners")]
    sizes_pdf = (
        partitioner.ordinary()
        .select(spark_partition_id().alias("sender"), "strip", *size_cols)
        .toPandas()
    )
    shuffle_load = sizes_pdf.groupby("sender").partners.sum()
    compute_load = (
        (sizes_pdf.own * sizes_pdf.partners)
        .groupby(sizes_pdf.strip % partitioner.tasks)
        .sum()
    )
    assert len(sizes_pdf) <= 20_000 + 5 * 500
    assert all(
        load.max() < 1.75 * load.sum() / partitioner.tasks
        for load in (shuffle_load, compute_load)
    )

    matrix = (
        residuals.toPandas()
        .pivot(index="user_id", columns="movie_id", values="residual")
        .fillna(0)
        .to_numpy()
    )
    matrix = matrix / np.linalg.norm(matrix, axis=0)
    cosines = matrix.T @ matrix - 2 * np.eye(2000)
    actual = (
        find_similar_movies(residuals, blocks=500)
        .toPandas()
        .sort_values(["movie_id", "place"])
    )
    np.testing.assert_allclose(
        actual.similarity, -np.sort(-cosines)[:, :10].ravel(), atol=1e-6
    )
    np.testing.assert_allclose(
        actual.similarity, cosines[actual.movie_id, actual.other_movie_id], atol=1e-9
    )


def test_two_users_rating_every_movie_do_not_cause_quadratic_work(spark):
    movie_id = col("id")
    raters = array(lit(-1), lit(-2), floor(movie_id / 2))
    movies_df = spark.range(100_000)
    residuals = movies_df.withColumn("rater", explode(raters)).selectExpr(
        "rater user_id", "id movie_id", "1D residual"
    )
    expected = movies_df.selectExpr(
        "id movie_id",
        "1 place",
        "id ^ 1 other_movie_id",
        "3L n_common",
        "1D similarity",
    )
    assert_same_rows(find_similar_movies(store(residuals)), expected)
