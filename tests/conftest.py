"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from riskloom.schemas import INPUT_TABLES
from riskloom.session import build_session
from tests.odd_rows import write_table, write_with_edge_cases
from tests.support import settings

# Queries on small test data finish too quickly to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        "riskloom-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Simulate large data by disabling partition coalescing and automatic broadcast joins."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory) -> str:
    """The smallest dataset plus many edge-case rows, for tests that assert exact results."""
    return write_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd"), 400
    )


@pytest.fixture(scope="session")
def training_data(data_root, tmp_path_factory) -> str:
    """A dataset with enough fraud examples to train a model, plus a few edge-case rows."""
    return write_with_edge_cases(
        data_root / "sf0.01", tmp_path_factory.mktemp("training"), 20
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Empty input tables."""
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(folder, name, [])
    return str(folder)
