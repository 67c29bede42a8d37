import os

import pytest
from pyspark.sql import SparkSession

from tests import building


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tests run many short queries, so planning, code generation and file listing dominate the runtime.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_overrides
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset with 10,000 accidents and 3,000 counties."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample dataset with 100,000 accidents, enough to test a model on a single state and year."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small synthetic dataset of edge-case rows."""
    return building.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **building.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Small synthetic dataset with no accidents."""
    return building.write_data_dir(tmp_path_factory.mktemp("empty"))
