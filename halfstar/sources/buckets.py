"""Bucketed tables, which let joins and aggregations on the bucket key avoid a shuffle."""

import contextlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, pmod
from pyspark.sql.types import StructType

from halfstar.operators.joins import hot_keys
from halfstar.operators.ranks import top_k_per_group
from halfstar.runtime import run_concurrently, estimate_num_tasks
from halfstar.sources import files
from halfstar.sources.outputs import publishing

_CANDIDATES_PER_KEY = 16
_CO_PARTITION_CONF_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


@contextlib.contextmanager
def joining_in_buckets(spark: SparkSession) -> Iterator[None]:
    """Allow shuffle-free bucketed joins when the join keys are a superset of the bucket key."""
    previous_value = spark.conf.get(_CO_PARTITION_CONF_KEY)
    spark.conf.set(_CO_PARTITION_CONF_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_CO_PARTITION_CONF_KEY, previous_value)


@contextlib.contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog entry. Dropping the table keeps its files."""
    table_name = f"halfstar_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _absolute(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@dataclass(frozen=True)
class BucketSpec:
    """A Parquet layout of ``count`` buckets, bucketed and sorted by a single ``key``."""

    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def even_key(self, spark: SparkSession, value: Column, num_keys: int) -> Column:
        """Map an integer to one of ``num_keys`` keys that hash evenly across buckets. A few arbitrary keys would skew."""
        bucket = pmod(F.hash("id"), lit(self.count))
        candidates_df = spark.range(
            _CANDIDATES_PER_KEY * max(num_keys, self.count)
        ).withColumn("bucket", bucket)
        round_robin_rows = (
            top_k_per_group(candidates_df, ["bucket"], ["id"], num_keys)
            .orderBy("place", "bucket")
            .take(num_keys)
        )
        return expr(f"array({', '.join(f'{row.id}L' for row in round_robin_rows)})")[
            pmod(value, lit(num_keys))
        ]

    def write(self, partitioned_df: DataFrame, path: str, **options: str) -> None:
        """Write rows already repartitioned by ``deal`` to a new folder, as one file per bucket."""
        with _temp_table_name(partitioned_df.sparkSession) as table_name:
            writer = (
                partitioned_df.write.format("parquet")
                .bucketBy(self.count, self.key)
                .sortBy(self.key)
            )
            writer.options(
                path=_absolute(partitioned_df.sparkSession, path), **options
            ).saveAsTable(table_name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder. No existing metastore entry is needed, so this works from any session."""
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with _temp_table_name(spark) as table_name:
            columns_ddl = schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION ?",
                [_absolute(spark, path)],
            )
            return spark.table(table_name)


@dataclass(frozen=True)
class ByUser:
    """A table split to handle skew: ``regular`` holds the bucketed users, and ``busy`` the unbucketed hot keys."""

    regular: DataFrame
    busy: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "ByUser":
        """Apply a per-row or per-user transform to both parts. Per-user aggregations shuffle only ``busy``."""
        return ByUser(transform(self.regular), transform(self.busy))

    def join(self, users: "ByUser", how: str = "left") -> "ByUser":
        """Join a table with the same layout and one row per user, whose ``busy`` part is small enough to broadcast."""
        busy_df = self.busy.join(broadcast(users.busy), "user_id", how)
        return ByUser(self.regular.join(users.regular, "user_id", how), busy_df)

    def rows(self) -> DataFrame:
        """Union both parts into a single DataFrame."""
        return self.regular.unionByName(self.busy)


class UserBuckets:
    """A folder of tables that share the same bucketing by ``user_id``.

    Each bucket is read by one task, so hot users and rows with a null ``user_id`` are stored unbucketed to
    avoid skew. There are at most four hot users per shuffle partition. The folder's layout file lists them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        layout = files.read_json(spark, self._layout_file(folder))
        self.buckets = BucketSpec("user_id", layout["buckets"])
        self.busy_users = layout["busy_users"]

    @classmethod
    def laid_out_for(
        cls, df: DataFrame, folder: str, num_buckets: int = 0
    ) -> "UserBuckets":
        """Open the folder, deriving a layout from ``df`` if it has none. The default bucket count depends on size."""
        spark = df.sparkSession
        path = cls._layout_file(folder)
        if not files.exists(spark, path):
            hot_user_ids = sorted(hot_keys(df, "user_id").keys() - {None})
            with publishing(spark, path) as staging_path:
                files.write_json(
                    spark,
                    staging_path,
                    {
                        "buckets": num_buckets or estimate_num_tasks(df),
                        "busy_users": hot_user_ids,
                    },
                )
        return cls(spark, folder)

    def deal(self, df: DataFrame) -> ByUser:
        """Split off hot and null users, and repartition the remaining rows by bucket."""
        return ByUser(
            self.buckets.deal(df.filter(~self._is_busy())), df.filter(self._is_busy())
        )

    def read(self, name: str) -> ByUser:
        """Read a committed table."""
        busy_df = self.spark.read.parquet(files.join(self.folder, name, "busy"))
        return ByUser(
            self.buckets.read(
                self.spark, files.join(self.folder, name, "regular"), busy_df.schema
            ),
            busy_df,
        )

    def table(self, name: str, build: Callable[[], ByUser]) -> ByUser:
        """Return the named table, calling ``build`` and writing the result only if it is not committed yet."""
        if not files.exists(self.spark, path := files.join(self.folder, name)):
            table = build()
            with publishing(self.spark, path) as staging_path:
                run_concurrently(
                    self.spark,
                    lambda: self.buckets.write(
                        table.regular, files.join(staging_path, "regular")
                    ),
                    lambda: table.busy.write.parquet(files.join(staging_path, "busy")),
                )
        return self.read(name)

    def _is_busy(self) -> Column:
        return isnull("user_id") | col("user_id").isin(self.busy_users)

    @staticmethod
    def _layout_file(folder: str) -> str:
        return files.join(folder, "_layout.json")
