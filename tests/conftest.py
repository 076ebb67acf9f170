"""Shared test fixtures: a Spark session and the sample and edge-case input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sluiceway.session import build_session
from sluiceway.workspace import session_settings
from tests.odd_tables import EdgeCaseTables
from tests.support import LARGE_SCALE_SETTINGS, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a non-UTC time zone, which must not affect any result."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Disable the JVM's optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark, monkeypatch) -> Iterator[None]:
    """Apply large-scale settings and sample all rows so joins are salted; a tiny sample would miss the hot keys."""
    monkeypatch.setattr("sluiceway.operators.joins._SAMPLED_SHARE", 1.0)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EdgeCaseTables(2).tables())
