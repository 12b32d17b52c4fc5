"""Queries that compare forecasts with observations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import verification
from ridgecast.operators.forecast.samples import current_samples
from ridgecast.operators.observations.cleaning import clean_observations
from ridgecast.operators.observations.conditions import summarise_period
from ridgecast.plans.defaults import (
    BRIEFING_DAY,
    BRIEFING_FIGURES,
    ENSEMBLE_TEMPERATURE,
    TEMPERATURE,
    TEMPERATURE_QUARTILES,
    WET_DAY_PROBABILITY,
)
from ridgecast.sources.dataset import Dataset


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error metrics against observations, by station, model and lead day."""
    data = Dataset(spark, data_dir)
    samples = current_samples(
        data["forecast_samples"], TEMPERATURE, ENSEMBLE_TEMPERATURE
    )
    observed = verification.get_observed_temperature(
        data["observations"], data["station_meta"]
    )
    return verification.compute_error_metrics(samples, observed)


def precip_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast wet-day probabilities with observed wet-day frequencies."""
    data = Dataset(spark, data_dir)
    probabilities = verification.get_wet_day_probabilities(
        data["forecast_samples"], WET_DAY_PROBABILITY
    )
    return verification.compute_reliability(
        probabilities,
        verification.label_wet_days(data["observations"], data["station_meta"]),
    )


def ensemble_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often observed temperatures fall in the ensemble's interquartile range, by station and lead day."""
    data = Dataset(spark, data_dir)
    observed = verification.get_observed_temperature(
        data["observations"], data["station_meta"]
    )
    return verification.compute_interval_coverage(
        data["forecast_samples"], observed, *TEMPERATURE_QUARTILES
    )


def forecast_at_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each named station's observations to the temperature forecast in effect at the time (as-of join)."""
    data = Dataset(spark, data_dir)
    cleaned = clean_observations(data["observations"], data["station_meta"])
    return verification.join_forecast_as_of(
        cleaned, current_samples(data["forecast_samples"], TEMPERATURE)
    )


def morning_briefing(
    spark: SparkSession, data_dir: str, today: date = BRIEFING_DAY
) -> DataFrame:
    """Return one row per station, joining a summary of its last 24 observed hours with today's latest forecast."""
    data = Dataset(spark, data_dir)
    outlook = verification.build_daily_outlook(
        data["forecast_samples"],
        data.catalogue(),
        data.stations(),
        today,
        BRIEFING_FIGURES,
    )
    observed = summarise_period(data["observations"], data["station_meta"])
    return observed.select("station", "last_time", "tpres", "hs", "hn24swe").join(
        outlook, "station", "full"
    )
