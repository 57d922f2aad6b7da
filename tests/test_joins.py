"""Test that the join helpers match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from halfstar.operators import joins
from halfstar.operators.cleaning import get_latest_ratings, materialize_latest_ratings
from halfstar.operators.joins import hot_keys, lookup_join, natural_join
from halfstar.sources.tables import RATINGS_SCHEMA, create_small_table
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    physical_plan,
    rows_of,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates of one row and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 5000)
    value = when(key.isNull(), col("id"))
    return spark.range(90_000, numPartitions=32).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def table(spark):
    return spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


def test_hot_keys_detects_only_skewed_keys_including_null(skewed, table):
    assert set(hot_keys(skewed, "key")) == {7, None}
    assert not hot_keys(table, "key")


def test_single_scan_detects_hot_users_and_hot_movies(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS user_id", "IF(id % 4 = 0, -2, id) AS movie_id"
    )
    assert set(hot_keys(df, "movie_id")) == {-2}
    monkeypatch.delattr(joins, "_take_census")
    assert set(hot_keys(df, "user_id")) == {-1}


def test_small_lookup_table_is_broadcast(skewed, table):
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, table, "key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, no_broadcast, how):
    joined_df = lookup_join(skewed, table, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(table, "key", how))


def test_large_lookup_is_prefiltered_when_left_side_is_small(spark):
    lookup_df = spark.range(3_000_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    joined_df = lookup_join(
        create_small_table(spark, [(5,), (5,), (-1,), (None,)], "key bigint"),
        lookup_df,
        "key",
    )
    assert "BroadcastHashJoin LeftSemi" in physical_plan(joined_df)
    assert rows_of(joined_df) == [(None, None), (-1, None), (5, 10), (5, 10)]


def test_large_lookup_is_prefiltered_when_only_left_keys_can_be_broadcast(spark):
    lookup_df = spark.range(3_000_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    wide_df = spark.range(300_000).selectExpr(
        "id AS key", *(f"id + {n} AS value_{n}" for n in range(12))
    )
    assert "BroadcastHashJoin LeftSemi" in physical_plan(
        lookup_join(wide_df, lookup_df, "key")
    )


def test_salted_join_spreads_duplicates_and_null_keys_across_partitions(
    skewed, table, fixed_tasks
):
    assert largest_partition_fraction(skewed.join(table, "key", "left")) > 0.33
    assert largest_partition_fraction(lookup_join(skewed, table, "key")) < 0.25


def test_deduplication_spreads_hot_user_across_files(spark, fixed_tasks):
    user_id = when(col("id") % 3 == 0, 1).otherwise(col("id") % 9000)
    base_df = spark.range(60_000).withColumn("user_id", user_id)
    ratings_df = base_df.selectExpr(
        "user_id", "id % 50000 AS movie_id", "3D AS rating", "id AS ts"
    )
    materialized_df = materialize_latest_ratings(ratings_df)
    assert_same_rows(materialized_df, get_latest_ratings(ratings_df))
    assert (
        materialized_df.groupBy("_metadata.file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 0.2 * materialized_df.count()
    )


def test_materialized_deduplication_keeps_latest_then_highest_rating(spark):
    expected = [
        (1, 1, 1.0, 9),
        (1, 2, 4.5, 7),
        (1, 3, 2.0, -(2**63)),
        (1, 4, 3.5, None),
        (2, 1, 5.0, 1),
    ]
    dropped = [
        (1, 1, 5.0, 8),
        (1, 1, 9.0, 10),
        (1, 2, 4.0, 7),
        (1, 3, 5.0, None),
        (1, 4, 3.0, None),
        (2, 1, 5.0, 1),
    ]
    ratings_df = create_small_table(
        spark, dropped + expected, RATINGS_SCHEMA
    ).withColumn("place", lit("extra"))
    assert (
        rows_of(materialize_latest_ratings(ratings_df))
        == rows_of(get_latest_ratings(ratings_df))
        == expected
    )


def test_natural_join_is_null_safe(spark):
    left_df = create_small_table(
        spark, [(1, None), (1, "a"), (2, None)], "id bigint, title string"
    )
    right_df = create_small_table(
        spark, [(None, 1, "x")], "title string, id bigint, note string"
    )
    assert rows_of(natural_join(left_df, right_df)) == [(1, None, "x")]
    assert rows_of(natural_join(left_df, right_df, "left_anti")) == [
        (1, "a"),
        (2, None),
    ]


def test_natural_join_matches_int_and_bigint_keys(spark):
    left_df = create_small_table(spark, [(1,), (2,)], "id int")
    right_df = create_small_table(spark, [(1,), (2**40,)], "id bigint")
    assert rows_of(natural_join(left_df, right_df)) == [(1,)]


def test_natural_join_requires_shared_column(spark):
    with pytest.raises(ValueError, match="share no column"):
        natural_join(spark.range(1), spark.range(1).toDF("other"))
