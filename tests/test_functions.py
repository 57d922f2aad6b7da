"""Test edge cases of column expressions."""

import math

import pytest
from pyspark.sql.functions import array, avg, col, lit, transform, var_pop

from halfstar.functions import dates, draws, genres, numbers, parsing
from halfstar.sources.tables import create_small_table


def evaluate(spark, column_fn, values, sql_type):
    df = create_small_table(spark, [(value,) for value in values], f"x {sql_type}")
    return [value for (value,) in df.select(column_fn(col("x"))).collect()]


def assert_maps(spark, column_fn, sql_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, sql_type))) == cases


def test_release_year_extracts_first_digits_from_last_six_characters(spark):
    cases = {
        "2001: Gamma (Cut 2) (1968)": 1968,
        "Range (1990-1995)": 1995,
        "Padded (1984)  ": 984,
        "Catch 22": 22,
        "1984 and all that": None,
        "Wide (２００１)": None,
        "7🎬🎬🎬🎬🎬": 7,
        "": None,
        None: None,
    }
    assert_maps(spark, dates.release_year, "string", cases)


def test_utc_year_handles_boundaries_and_is_null_out_of_range(spark):
    cases = {
        946684799: 1999,
        946684800: 2000,
        0: 1970,
        -1: 1969,
        None: None,
        2**63 - 1: None,
    }
    cases |= {
        dates.MIN_EPOCH_SECONDS: 1,
        dates.MIN_EPOCH_SECONDS - 1: None,
        dates.MAX_EPOCH_SECONDS: 9999,
        dates.MAX_EPOCH_SECONDS + 1: None,
    }
    assert_maps(spark, dates.utc_year, "bigint", cases)


def test_age_bucket_rounds_to_nearest_five_years(spark):
    cases = {-3: -5, -2: 0, 2: 0, 3: 5, 1998: 2000, None: None}
    assert_maps(spark, lambda age: dates.age_bucket(age, lit(0)), "int", cases)


def test_half_stars_rounds_ties_to_whole_star_and_avoids_negative_zero(spark):
    assert_maps(
        spark,
        numbers.half_stars,
        "double",
        {3.25: 3.0, 3.75: 4.0, 3.26: 3.5, 5.4: 5.5, None: None},
    )
    assert (
        math.copysign(1, evaluate(spark, numbers.half_stars, [-0.1], "double")[0]) == 1
    )


@pytest.mark.parametrize(
    ("sql_type", "cases"),
    [
        (
            "bigint",
            {
                " 007 ": 7,
                "-5": -5,
                "0" * 30 + "1": 1,
                str(-(2**63)): -(2**63),
                str(2**63): None,
                "1.0": None,
            },
        ),
        ("bigint", dict.fromkeys(["", "+1", "\t1", "1\n", '"1"', "１", "NA", "- 1"])),
        (
            "double",
            {"4": 4.0, " -3.50 ": -3.5}
            | dict.fromkeys(["3,5", "NaN", "1e1", ".5", "5.", "4d", "Infinity"]),
        ),
        ("string", {" as is ": " as is ", "": ""}),
    ],
)
def test_parse_field_accepts_only_plain_decimals_as_numbers(spark, sql_type, cases):
    assert_maps(
        spark,
        lambda text: parsing.parse_field(array(text), 0, sql_type),
        "string",
        cases,
    )


def test_genres_are_not_normalized_and_null_list_yields_one_null_genre(spark):
    def round_trip_genres(text):
        return transform(
            genres.to_genre_keys(genres.distinct_genres(text)),
            lambda key: genres.key_to_genre(key),
        )

    assert_maps(
        spark,
        round_trip_genres,
        "string",
        {"a|A|a|| a": ["a", "A", "", " a"], "": [""], "|": [""], None: [None]},
    )


def test_row_mean_skips_nulls(spark):
    df = create_small_table(
        spark, [(1.0, None, 2.0), (None, None, None)], "a double, b double, c double"
    )
    assert [mean for (mean,) in df.select(numbers.row_mean(df.columns)).collect()] == [
        1.5,
        None,
    ]


def test_argmin_ignores_null_scores_and_breaks_ties_by_smaller_value(spark):
    scores_df = create_small_table(
        spark,
        [(0.0, None), (2.0, 0.8), (1.0, 0.8 + 1e-13), (3.0, 0.9)],
        "penalty double, rmse double",
    )
    assert (
        scores_df.agg(numbers.argmin_by_score(col("penalty"), col("rmse"))).first()[0]
        == 1.0
    )


def test_poisson_counts_have_unit_mean_and_variance(spark):
    counts_df = spark.range(100_000).select(
        draws.uniform_to_poisson(draws.uniform(1, "id")).alias("count")
    )
    assert tuple(
        counts_df.agg(avg("count"), var_pop("count")).first()
    ) == pytest.approx((1, 1), abs=0.02)
