"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from halfstar import get_session
from tests.awkward import build_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    # Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = get_session("halfstar tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_tasks(spark, no_broadcast):
    """Disable AQE as well as automatic broadcasts, so that partition coalescing cannot hide skew."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to a dataset with about 5,000 ratings."""
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a dataset with about 50,000 ratings."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to a dataset ten times the size of the medium one."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Path to a synthetic dataset with hot keys, extreme values, nulls and duplicates."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
