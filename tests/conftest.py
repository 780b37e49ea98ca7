"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barloom.queries.snapshot import Snapshot
from barloom.session import build_session
from barloom.sources.warehouse import Warehouse, trial_warehouse
from tests.awkward import write_edge_case_snapshot

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: Path) -> Snapshot:
    """Return a snapshot of realistic, dirty data for 60 tickers."""
    return Snapshot(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    """Return a snapshot of handwritten edge cases: extreme values, ties and malformed rows."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(snapshot_dir)
    return Snapshot(spark, str(snapshot_dir))


@pytest.fixture
def warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty temporary warehouse."""
    with trial_warehouse(spark) as temp_warehouse:
        yield temp_warehouse
