"""Shared pytest fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placeledger.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from placeledger.plans.workspace import Workspace
from placeledger.session import build_session
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import INPUT_KINDS, write_tables

# Tests run many short jobs, so the optimizing JIT compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks, as a cluster would."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A session that forces large-table query plans on small data, in a time zone far from UTC.

    Automatic broadcasts and partition coalescing are disabled, and four rows make a hot key.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(1).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(awkward_tables, tmp_path_factory) -> str:
    """A directory of empty tables and header-only level files."""
    headers = {"extract_files": awkward_tables["extract_files"]}
    return write_tables(tmp_path_factory.mktemp("empty"), headers)


@pytest.fixture(scope="session")
def inputs(spark, strained_spark, sample_dir, awkward_dir, empty_dir):
    """Map each of the `INPUT_KINDS` to its Spark session and data directory."""
    pairs = ((spark, sample_dir), (strained_spark, awkward_dir), (spark, empty_dir))
    return dict(zip(INPUT_KINDS, pairs, strict=True))


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))
