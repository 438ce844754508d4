"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from debtlens.operators import joins
from debtlens.session import build_session, session_settings
from tests.odd_tables import write_with_edge_cases

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Test data is tiny, so fast JIT compilation matters more than optimized code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, small_folder: str, tmp_path_factory) -> str:
    """Write the smallest sample dataset plus edge-case entities and rows, and return its path."""
    output_dir = str(tmp_path_factory.mktemp("odd-tables"))
    write_with_edge_cases(small_folder, output_dir)
    return output_dir


@pytest.fixture
def no_broadcasts(spark: SparkSession, monkeypatch) -> Iterator[None]:
    """Disable size-based broadcast joins for the duration of a test."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
