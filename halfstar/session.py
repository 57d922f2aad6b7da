"""Default SparkSession for the jobs. The library also works with any user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Jobs run many short, repeated plans, so enlarge the codegen cache and avoid the overhead of
# PySpark recording a call site for every column expression.
_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "halfstar", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """The running session, or a new one. Master, sizing and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
