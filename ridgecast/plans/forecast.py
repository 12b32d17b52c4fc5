"""Queries over the stored point values of earlier forecast runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridgecast.catalogue import NUMERIC_RULES
from ridgecast.jobs.newest_forecast import LatestForecastTable
from ridgecast.operators.forecast import analysis, daily
from ridgecast.operators.forecast.daily import DAILY_COLUMNS, DailyRules
from ridgecast.operators.forecast.listings import parse_listings, resolve_time_axes
from ridgecast.operators.forecast.requests import plan_series
from ridgecast.operators.forecast.samples import collect_run_dates
from ridgecast.plans.defaults import (
    ORDERED_LAYERS,
    CUMULATIVE_PRECIP,
    SNOW,
    UTC_OFFSET,
    WIND_DIRECTION,
    WIND_SPEED,
)
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.workspace import materialise, scratch_folder


def daily_forecast(
    spark: SparkSession, data_dir: str, rules: DailyRules = DailyRules()
) -> DataFrame:
    """Aggregate each run's point values by day over the full horizon, using each layer's aggregation rule."""
    data = Dataset(spark, data_dir)
    daily_values = daily.daily_forecast(
        data["forecast_samples"], data.catalogue(), data.stations(), rules
    )
    return daily_values.select(DAILY_COLUMNS)


def daily_forecast_local(
    spark: SparkSession, data_dir: str, utc_offset: timedelta = UTC_OFFSET
) -> DataFrame:
    """Build the daily forecast using the stations' local calendar days."""
    return daily_forecast(spark, data_dir, DailyRules(utc_offset=utc_offset))


def sample_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored series with the service's advertised time steps to find incomplete reports."""
    data = Dataset(spark, data_dir)
    samples = data["forecast_samples"]
    catalogue = data.catalogue()
    run_dates = collect_run_dates(samples)
    time_axes = materialise(
        resolve_time_axes(
            parse_listings(data["capability_docs"]), catalogue, run_dates
        ),
        "time-axes",
    )
    return analysis.sample_completeness(
        samples,
        plan_series(data.stations(), time_axes, catalogue, run_dates),
        time_axes,
    )


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run into a stored table and return the latest value per station, layer and valid time."""
    samples = Dataset(spark, data_dir)["forecast_samples"]
    latest_table = LatestForecastTable(spark, scratch_folder(spark, "newest-forecast"))
    for run_date in collect_run_dates(samples):
        latest_table.apply_run(samples, run_date)
    return latest_table.read()


def forecast_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each daily value since the previous run that included it."""
    data = Dataset(spark, data_dir)
    daily_values = daily.compute_non_null_daily_values(
        data["forecast_samples"], data.catalogue().having(*NUMERIC_RULES)
    )
    return analysis.compare_consecutive_runs(daily_values.drop("value_text"))


def precip_deaccumulation(
    spark: SparkSession, data_dir: str, layer: str = CUMULATIVE_PRECIP
) -> DataFrame:
    """Convert a cumulative layer to daily amounts, since summing running totals would overcount precipitation."""
    return analysis.deaccumulate(Dataset(spark, data_dir)["forecast_samples"], layer)


def snow_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast snowfall by the accompanying wind to show which slopes will be wind-loaded."""
    data = Dataset(spark, data_dir)
    return analysis.snow_by_wind(
        data["forecast_samples"], data.stations(), SNOW, WIND_DIRECTION, WIND_SPEED
    )


def snowfall_ranking(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top stations in each run, ranked by maximum snowfall in any 24-hour window."""
    return analysis.snowfall_ranking(
        Dataset(spark, data_dir)["forecast_samples"], SNOW, places
    )


def ensemble_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ensemble values that violate their expected order, e.g. when the service changes model cycle mid-run."""
    return analysis.find_ordering_violations(
        Dataset(spark, data_dir)["forecast_samples"], ORDERED_LAYERS
    )
