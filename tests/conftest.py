from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from ridgecast.session import create_session_builder
from tests.awkward import write_edge_case_tables
from tests.worked import answer

cloudpickle.register_pickle_by_value(tests)
# Disable Hypothesis timing checks: background Spark activity makes per-example timings unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    session = (
        create_session_builder("ridgecast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.session.timeZone", "America/Vancouver")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the folder containing one season of recorded data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the recorded tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of small synthetic tables with many ties, boundary values, duplicates and corrupt records."""
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.fixture
def worked(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a named query on tables passed as keyword arguments and returns its rows."""
    return partial(answer, spark, tmp_path)
