"""Shared fixtures for the Spark session and the test data folders."""

import os

import pytest
from pyspark.sql import SparkSession

from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with daylight saving to catch results that depend on the session zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Listing local folders on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Code generation and plan descriptions dominate run time on tiny inputs, so reduce both.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=_SETTINGS | conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def all_dirs(sample_dir, odd_dir, empty_dir) -> list[str]:
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def store(warehouse) -> LogStore:
    return LogStore.open(warehouse)
