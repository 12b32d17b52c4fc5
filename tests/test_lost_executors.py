"""Tests that jobs writing files or tables match their reference SQL when tasks and shuffle outputs are lost."""

from __future__ import annotations

import pytest

from ridgecast.plans.index import QUERIES
from ridgecast.plans.sql import build_statement
from tests.faults import losing_executors
from tests.support import assert_same_rows, run_sql

JOBS = [
    "forecast_report",
    "observation_archive",
    "telemetry_download",
    "stream_fetch_health",
]


@pytest.mark.parametrize("name", JOBS)
def test_executor_loss_does_not_change_results(spark, awkward, name):
    with losing_executors(spark):
        actual = QUERIES[name](spark, awkward).toArrow()
    assert_same_rows(actual, run_sql(build_statement(name), awkward))
