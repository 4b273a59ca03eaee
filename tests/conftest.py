import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hiremill.session import BROADCAST_MAX_BYTES, ROWS_PER_TASK, session_builder
from hiremill.sources.lake import Lake
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("hiremill-tests")
        # Retry failed tasks once, to mimic task retries on a cluster.
        .master("local[*, 2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-input and skew-handling code paths."""
    with settings(
        spark,
        {
            BROADCAST_MAX_BYTES: "0",
            ROWS_PER_TASK: "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default settings, and the edge-case tables with `tiny_limits`."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
