"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from porchlight.queries.inputs import OUTPUT_SETTING, DataFolder
from porchlight.session import build_session, temporary_settings
from porchlight.sources.output import OutputWriter
from tests.support import LARGE_INPUT_PLANS, Tables

# Tests inspect job plans and stages, which must not be evicted while other jobs run concurrently.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.sql.ui.explainMode": "formatted",
    "spark.sql.ui.retainedExecutions": "3000",
    "spark.ui.retainedJobs": "5000",
    # Skipped stages are evicted first regardless of age, so this must exceed the suite's total stage count.
    "spark.ui.retainedStages": "1000000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {**_SETTINGS, OUTPUT_SETTING: str(tmp_path_factory.mktemp("output"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the mid-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def sample(spark: SparkSession, sample_dir: str) -> DataFolder:
    return DataFolder(spark, sample_dir)


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Tables:
    return Tables(spark, tmp_path)


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> OutputWriter:
    return OutputWriter.at(spark, str(tmp_path / "out"))


@pytest.fixture
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Treat every input as too large for one task and every lookup as too large to broadcast."""
    with temporary_settings(spark, LARGE_INPUT_PLANS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with the plans for small inputs, and again with those for large ones."""
    if request.param == "large":
        request.getfixturevalue("large_input_plans")
