"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ridgecast.operators.forecast.replies import latency_quantiles
from ridgecast.plans import fetching, observations
from ridgecast.plans.sql import build_statement
from tests.support import run_sql

parametrize_datasets = pytest.mark.parametrize("folder", ["recorded", "awkward"])


def assert_quantiles(estimates, groups, probabilities, slack):
    """Assert that each estimated quantile has a rank error of at most ``slack``.

    ``estimates`` contains (key1, key2, count, *quantiles) rows; ``groups`` contains (key1, key2, values) rows.
    """
    values_by_key = {(key1, key2): np.array(values) for key1, key2, values in groups}
    assert len(estimates) == len(values_by_key)
    for key1, key2, count, *quantiles in estimates:
        values = values_by_key[key1, key2]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert quantile in values
            assert (values < quantile).mean() <= probability + slack
            assert (values <= quantile).mean() >= probability - slack


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@parametrize_datasets
def test_reading_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups_sql = f"SELECT station_number, reading, list(value) FROM ({build_statement('series_readings')}) GROUP BY ALL"
    estimates = observations.reading_quantiles(spark, data_dir).collect()
    assert_quantiles(
        estimates, fetch_sql_rows(groups_sql, data_dir), [0.01, 0.5, 0.99], slack=0.005
    )


@parametrize_datasets
def test_latency_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups_sql = "SELECT run_date, layer, list(seconds) FROM point_responses GROUP BY run_date, ROLLUP (layer)"
    estimates = fetching.fetch_latency_quantiles(spark, data_dir).collect()
    assert_quantiles(
        estimates, fetch_sql_rows(groups_sql, data_dir), [0.5, 0.95, 0.99], slack=0.002
    )


def test_quantiles_stay_within_tolerance_when_many_sketches_are_merged(spark):
    count = 1_000_003
    seconds = (col("id") * 7_919 % count).cast("double")
    responses_df = spark.range(0, count, 1, 64).withColumns(
        {"run_date": lit(1), "layer": lit("a"), "seconds": seconds}
    )
    groups = [(1, layer, np.arange(count)) for layer in ("a", None)]
    assert_quantiles(
        latency_quantiles(responses_df).collect(),
        groups,
        [0.5, 0.95, 0.99],
        slack=0.002,
    )


@parametrize_datasets
def test_archive_growth(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        WITH keyed AS (SELECT received_at::date AS day, [station_number, date_text, time_text] AS key FROM observations)
        SELECT day, count(*) AS raw_rows, count(DISTINCT key[1]) AS stations, count(DISTINCT key) AS day_keys,
            (SELECT count(DISTINCT key) FROM keyed AS earlier WHERE earlier.day <= keyed.day) AS archive_keys
        FROM keyed GROUP BY day ORDER BY day
    """
    estimates = sorted(observations.archive_growth_estimate(spark, data_dir).collect())
    for estimate, expected in zip(
        estimates, fetch_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)
