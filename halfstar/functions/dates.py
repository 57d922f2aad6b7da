"""Date and movie age expressions. Timestamps are epoch seconds read as UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_substr,
    substring,
    when,
    year,
)

from halfstar.functions.numbers import round_to_step

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# The first and last second of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Titles end with the release year, e.g. "(1987)".
YEAR_SUFFIX_LENGTH = 6

# A year has at most four digits and a title's suffix six, so there are at most about
# 202,000 age buckets. A table with one row per bucket is therefore always safe to broadcast.
AGE_COLUMN = "years_since_release"
AGE_BUCKET_YEARS = 5


def is_valid_timestamp(ts: Column) -> Column:
    """Return whether the timestamp falls in the years 1 to 9999."""
    return ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def to_utc_date(ts: Column) -> Column:
    """Convert the timestamp to a UTC date, or null outside the years 1 to 9999."""
    return date_from_unix_date(
        floor(when(is_valid_timestamp(ts), ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(ts: Column) -> Column:
    """Return the UTC year of the timestamp, or null outside the years 1 to 9999."""
    return year(to_utc_date(ts))


def year_suffix(title: Column) -> Column:
    """Return the title suffix that is expected to contain the release year."""
    return substring(title, -YEAR_SUFFIX_LENGTH, YEAR_SUFFIX_LENGTH)


def release_year(title: Column) -> Column:
    """Parse the first digit sequence in the title's suffix, with no range check. Return null if there is none."""
    return regexp_substr(year_suffix(title), lit("[0-9]+")).cast("int")


def age_bucket(rating_year: Column, movie_year: Column) -> Column:
    """Return the movie's age at rating time, rounded to the nearest five years. It may be negative."""
    return round_to_step(rating_year - movie_year, AGE_BUCKET_YEARS).cast("int")
