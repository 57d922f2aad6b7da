"""Test physical plans for scan pruning, shuffle counts and the absence of Python UDFs."""

import re

import pytest

from halfstar.operators.cleaning import get_latest_ratings
from halfstar.plans import fitting, preparation, reports, tuning
from halfstar.plans.dataset import Dataset
from tests.support import physical_plan


def plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def data(spark, small_data):
    return Dataset(spark, small_data)


def test_cleaning_pushes_down_filters_and_preaggregates_before_single_shuffle(data):
    clean_df = get_latest_ratings(data.log)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(rating,0.5\)", physical_plan(clean_df)
    )
    assert (
        "partial_max" in physical_plan(clean_df)
        and plan_operators(clean_df).count("Exchange") == 1
    )


def test_report_prunes_unused_columns(spark, small_data):
    plan = physical_plan(reports.title_averages(spark, small_data))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_age_profile_scans_ratings_and_catalogue_once_each(spark, small_data):
    assert plan_operators(reports.age_profile(spark, small_data)).count("Scan") == 2


def test_joining_small_catalogue_does_not_shuffle(spark, small_data):
    assert "Exchange" not in plan_operators(
        preparation.time_features(spark, small_data)
    )


def test_scoring_large_tables_uses_two_sort_merge_joins_without_aggregation_or_udfs(
    data, no_broadcast
):
    operators = plan_operators(data.model.predict(data.table("score_requests")))
    assert operators.count("SortMergeJoin") == 2
    assert not [
        name
        for name in operators
        if re.search("Aggregate|Python|Arrow|Cartesian|NestedLoop", name)
    ]


@pytest.mark.parametrize(
    ("query", "most_jobs"),
    [
        (fitting.predict_holdout, 35),
        (tuning.tune_all, 67),
        (fitting.validate_from_archives, 75),
    ],
)
def test_fitting_and_tuning_launch_a_bounded_number_of_jobs(
    spark, small_data, no_broadcast, query, most_jobs
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        query(spark, small_data).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(query.__name__)) <= most_jobs
