"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.listings.splits import Splits
from forecourt.plans.inputs import materialize_splits
from forecourt.plans.preparation import read_splits
from forecourt.session import default_settings
from tests.scale import large_data_paths

pytest.register_assert_rewrite("tests.compare")

# Tests run thousands of tiny jobs, which favours a compact heap and a large code cache.
JVM_OPTIONS = "-Xmn384m -XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m"


def data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with a large UTC offset to expose session time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a realistic dataset with about 7,000 training rows."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to a realistic dataset with about 700 training rows."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a realistic dataset with about 70,000 training rows."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def splits_path(spark: SparkSession, data_dir: str) -> str:
    return materialize_splits(spark, data_dir)


@pytest.fixture(scope="session")
def splits(spark: SparkSession, splits_path: str) -> Splits:
    return read_splits(spark, splits_path)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
