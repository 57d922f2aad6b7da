"""Test that movie similarities are exact on every shuffle and broadcast path and that payloads stay small."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import isnotnull

from halfstar import TrainingSet
from halfstar.plans import recommendations_sql
from halfstar.plans.dataset import Dataset
from halfstar.recommend import similar_movies
from halfstar.recommend.rating_lists import PACKED_LISTS_TYPE, RatingLists
from halfstar.recommend.residuals import compute_residuals
from halfstar.recommend.similar_movies import StripPartitioner, find_similar_movies
from halfstar.sources.scratch import store
from tests.support import assert_same_rows, connect, write_data_folder


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset with continuous ratings, 64-bit IDs and one heavy user who has a third of all rows."""
    rng = np.random.default_rng(0)

    def generate_ratings():
        pairs = [
            (user, int(rng.random() ** 3 * 300))
            for user in range(200)
            for _ in range(20)
        ]
        pairs += [(-1, movie) for movie in range(2000)]
        return [
            (user * 2**50, (movie - 9) * 2**51, rng.uniform(0.5, 5), 0)
            for user, movie in pairs
        ]

    return write_data_folder(
        tmp_path_factory.mktemp("similar"),
        ratings=generate_ratings(),
        holdout_ratings=generate_ratings(),
    )


def test_packing_round_trip_is_lossless():
    rng = np.random.default_rng(0)
    movies = np.append(rng.integers(0, 2**31, 70_000), [2**31 - 1, 0])
    large_lists = RatingLists(
        np.array([70_000, 2]), movies, rng.normal(size=len(movies))
    )
    single_list = RatingLists(np.array([1]), np.array([7]), np.array([0.1]))
    unpacked = RatingLists.unpacked(
        pa.chunked_array(
            [[large_lists.packed(), single_list.packed()]], PACKED_LISTS_TYPE
        )
    )
    for actual, *expected_parts in zip(unpacked, large_lists, single_list):
        np.testing.assert_array_equal(actual, np.concatenate(expected_parts))


def test_shuffle_payload_is_under_two_bytes_per_rating_pair(spark):
    columns = (
        "id DIV 100 user_id",
        "id % 100 * 20 + pmod(hash(id), 20) movie_id",
        "1 + pmod(hash(-id), 9) / 2 rating",
    )
    partitioner = StripPartitioner(
        compute_residuals(
            TrainingSet(store(spark.range(100_000).selectExpr(*columns)))
        ),
        blocks=40,
    )
    assert (
        partitioner.contents().filter(isnotnull("own")).toArrow().nbytes
        < 2 * 1000 * 100 * 99 / 2
    )


@pytest.mark.parametrize("known", [0, 30], ids=["no partner", "some partners"])
def test_cosine_similarity_is_exact_with_heavy_user_and_low_broadcast_limit(
    spark, data_dir, monkeypatch, known
):
    monkeypatch.setattr(similar_movies, "_BROADCAST_MOVIES", known)
    monkeypatch.setattr(similar_movies, "_UNRANKED_PAIRS", 16)
    monkeypatch.setattr(similar_movies, "_STRIP_RATINGS", 1000)
    residuals = compute_residuals(Dataset(spark, data_dir).plain_training)
    assert residuals.busy_users == [-(2**50)]
    similar_df = find_similar_movies(residuals, popular_raters=60, blocks=5)
    assert_same_rows(
        similar_df,
        connect(data_dir).sql(recommendations_sql.SIMILAR_MOVIES).to_arrow_table(),
    )
