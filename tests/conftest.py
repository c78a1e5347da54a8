import os

import pytest
from pyspark.sql import SparkSession

from reeltally.storage.folders import ParquetFolders
from reeltally.storage.warehouse import Warehouse
from tests.feeds import make_edge_case_feeds, write_feeds

# Tests run thousands of tiny queries, so planning and code generation dominate the runtime.
FAST_PLANNING_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession far from UTC, since results must not depend on its time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_PLANNING_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **make_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path):
    return ParquetFolders(spark, str(tmp_path / "layers"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
