import os
from pathlib import Path

import pytest

from roadlens.session import create_session
from roadlens.sources.dataset import Dataset
from roadlens.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import write_tables

# Test inputs are too small to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Generated dataset of 30 sites, including all the data quality issues seen in real loads."""
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Dataset with a few hand-written rows for each edge case."""
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
