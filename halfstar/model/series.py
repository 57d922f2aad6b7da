"""Training sets for multiple versions of a growing rating log, cleaned and partitioned once for all fits.

Versions share nearly all their ratings, so each rating is stored once, with the range of versions in which it is
the latest for its (user, movie) pair. Cleaning buckets the ratings by movie, so only one more shuffle is needed to
build ``UserTiles`` with the movie features for every version. Each version is still fitted on all of its own ratings.
"""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull, isnull, lit, when

from halfstar.functions.genres import genre_list
from halfstar.model.training import TrainingSet
from halfstar.model.user_tiles import UserTiles, compute_num_buckets
from halfstar.operators.cleaning import PAIR, RATING_COLUMNS, filter_valid_ratings
from halfstar.operators.features import extract_movie_features
from halfstar.operators.joins import hot_keys, stack
from halfstar.operators.ranks import top_k_per_group
from halfstar.runtime import run_concurrently
from halfstar.sources.buckets import BucketSpec
from halfstar.sources.scratch import new_scratch_path, store

# Each version adds two numeric columns to every rating in the tiles, so longer series should be split up.
VERSIONS_PER_SERIES = 8


def with_first_version(version: Column | int, log: DataFrame) -> DataFrame:
    """Select the rating columns and add ``since``, the first version that contains each rating."""
    return log.select(*RATING_COLUMNS, lit(version).cast("long").alias("since"))


def _latest_first_order() -> list[Column]:
    return [desc("ts"), desc("rating")]


def _build_validity_ranges(valid_ratings: DataFrame) -> DataFrame:
    """Keep rows that are their pair's latest for versions in ``[since, until)``. ``until`` is null if never superseded."""
    window = Window.partitionBy("movie_id", "user_id").orderBy(
        *_latest_first_order(), "since"
    )
    until = F.min("since").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return valid_ratings.withColumn("until", until).filter(
        "until IS NULL OR since < until"
    )


def _is_current(version: int) -> Column:
    return (col("since") <= version) & (isnull("until") | (col("until") > version))


class TrainingSeries:
    """Training sets for selected versions of a raw ``log`` produced by ``with_first_version``.

    ``catalogues`` maps each requested version to its movies. ``series[version]`` is equivalent to
    calling ``TrainingSet.from_log`` on the rows ingested up to and including that version.
    """

    def __init__(self, log: DataFrame, catalogues: Mapping[int, DataFrame]):
        spark = log.sparkSession
        valid_ratings = filter_valid_ratings(log)
        self._catalogues = dict(catalogues)
        self._sets: dict[int, TrainingSet] = {}
        self._buckets = BucketSpec("movie_id", compute_num_buckets(log, log.count()))
        # Skewed movies too large for one task are not bucketed. There are at most four per shuffle partition.
        self._is_busy = col("movie_id").isin(list(hot_keys(valid_ratings, "movie_id")))
        self._busy_users = list(hot_keys(valid_ratings, "user_id"))
        regular = _build_validity_ranges(
            self._buckets.deal(valid_ratings.filter(~self._is_busy))
        )
        scratch_path = new_scratch_path(spark)
        skewed = _build_validity_ranges(
            top_k_per_group(
                valid_ratings.filter(self._is_busy),
                [*PAIR, "since"],
                _latest_first_order(),
                1,
            )
        )
        write_buckets = partial(
            self._buckets.write, regular, scratch_path, compression="zstd"
        )
        _, self._busy = run_concurrently(
            spark, write_buckets, partial(store, skewed.drop("place"))
        )
        self._regular = self._buckets.read(spark, scratch_path, regular.schema)
        self._totals = store(
            stack(self._sum_by_movie(self._regular), self._sum_by_movie(self._busy))
        )

    def ratings(self, version: int) -> DataFrame:
        """Return the cleaned ratings as of the given version."""
        return (
            stack(self._regular, self._busy)
            .filter(_is_current(version))
            .select(*RATING_COLUMNS)
        )

    def __getitem__(self, version: int) -> TrainingSet:
        if version not in self._sets:
            movies = self._catalogues[version]
            build_tiles = partial(self._tiles_of, version)
            totals = self._totals.select("movie_id", *self._sums_of(version)).filter(
                isnotnull("movie_n")
            )
            self._sets[version] = TrainingSet(
                self.ratings(version), movies, totals=totals, lay_out=build_tiles
            )
        return self._sets[version]

    def _sum_by_movie(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(when(_is_current(version), value)).alias(f"{name}_{version}")
            for version in self._catalogues
            for name, value in (("movie_n", lit(1)), ("movie_total", col("rating")))
        ]
        return df.groupBy("movie_id").agg(*sums)

    @staticmethod
    def _sums_of(version: int) -> list[Column]:
        return [
            col(f"{name}_{version}").alias(name) for name in ("movie_n", "movie_total")
        ]

    def _listed_in(self, version: int) -> int:
        """Return the earliest version that shares this version's catalogue."""
        return min(
            other
            for other, movies in self._catalogues.items()
            if movies is self._catalogues[version]
        )

    @cached_property
    def _tiles(self) -> UserTiles:
        movie_features = self._totals
        for version in sorted(set(map(self._listed_in, self._catalogues))):
            catalogue = extract_movie_features(self._catalogues[version]).select(
                "movie_id", genre_list("genres"), "release_year"
            )
            renamed = catalogue.toDF(
                "movie_id", f"genre_list_{version}", f"release_year_{version}"
            )
            movie_features = movie_features.join(renamed, "movie_id", "left")
        enriched = stack(
            self._regular.join(
                self._buckets.deal(movie_features).hint("shuffle_hash"),
                "movie_id",
                "left",
            ),
            self._busy.join(
                broadcast(movie_features.filter(self._is_busy)), "movie_id", "left"
            ),
        )
        return UserTiles.dealing(enriched, self._buckets.count, self._busy_users)

    def _tiles_of(self, version: int) -> UserTiles:
        catalogue_cols = [
            col(f"{name}_{self._listed_in(version)}").alias(name)
            for name in ("release_year", "genre_list")
        ]
        current_ratings = self._tiles.stored.filter(_is_current(version))
        return UserTiles(
            current_ratings.select(
                *RATING_COLUMNS, *self._sums_of(version), *catalogue_cols, "tile"
            ),
            self._busy_users,
        )
