"""Queries that fit, save and apply a model."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgecast.functions.times import timestamp_ntz_lit
from ridgecast.models import road_status, sensor_anomalies
from ridgecast.models.day_types import FEATURES, DayTypes
from ridgecast.models.precip_calibration import Calibration
from ridgecast.models.temperature_bias import apply_corrections, fit_corrections
from ridgecast.operators.forecast.samples import current_samples
from ridgecast.operators.observations.cleaning import station_series
from ridgecast.operators.observations.climate import (
    DAILY_READINGS,
    aggregate_daily_weather,
)
from ridgecast.operators.observations.outliers import get_station_locations
from ridgecast.operators.verification import (
    get_observed_temperature,
    get_wet_day_probabilities,
    label_wet_days,
)
from ridgecast.plans.defaults import CUTOFF, TEMPERATURE, WET_DAY_PROBABILITY
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.stored_table import StoredTable
from ridgecast.sources.workspace import materialise, scratch_folder

log = logging.getLogger(__name__)


def temperature_bias_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Fit per-station temperature bias corrections on data before ``cutoff`` and apply them to later runs."""
    data = Dataset(spark, data_dir)
    train_df, test_df = _train_test_split(
        current_samples(data["forecast_samples"], TEMPERATURE), cutoff
    )
    corrections = fit_corrections(
        train_df, get_observed_temperature(data["observations"], data["station_meta"])
    )
    saved_corrections = StoredTable(
        spark, model_path or scratch_folder(spark, "temperature-bias")
    ).overwrite(corrections)
    return apply_corrections(test_df, saved_corrections)


def precip_calibration(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Calibrate wet-day probabilities for runs from ``cutoff`` onwards, using a model fitted on earlier days."""
    data = Dataset(spark, data_dir)
    train_df, test_df = _train_test_split(
        get_wet_day_probabilities(data["forecast_samples"], WET_DAY_PROBABILITY), cutoff
    )
    calibration = Calibration.fit(
        train_df, label_wet_days(data["observations"], data["station_meta"])
    )
    calibration.save(spark, model_path or scratch_folder(spark, "precip-calibration"))
    return calibration.apply(test_df)


def _train_test_split(
    samples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split samples into a training set verifiable by ``cutoff`` and a test set of runs from that date onwards."""
    is_earlier_run = col("run_date") < cutoff.date()
    return samples.filter(
        is_earlier_run & (col("valid_time") < timestamp_ntz_lit(cutoff))
    ), samples.filter(~is_earlier_run)


def road_status_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict road states from ``cutoff`` onwards using other sensors, to impute and cross-check reported states.

    The decision tree and its accuracy on these held-out days are saved to ``model_path``, which must be a new path.
    """
    model_dir = model_path or scratch_folder(spark, "road-status")
    examples = materialise(
        road_status.build_road_examples(Dataset(spark, data_dir)["observations"]),
        "road-examples",
    )
    is_train = col("obs_time") < timestamp_ntz_lit(cutoff)
    model = road_status.fit_road_model(examples.filter(is_train))
    if model is None:
        log.warning(
            "no road state was reported before %s, so none can be predicted", cutoff
        )
    else:
        model.save(f"{model_dir}/tree")
    predictions = road_status.predict_road_states(examples.filter(~is_train), model)
    accuracy_df = StoredTable(spark, f"{model_dir}/match_rates").overwrite(
        road_status.compute_accuracy_by_state(predictions)
    )
    for row in accuracy_df.take(len(road_status.ROAD_STATES) + 1):
        log.info(
            "held-out accuracy, %s: %.3f of %d rows",
            row.reported or "all states",
            row.match_rate,
            row.rows,
        )
    return predictions


def weather_day_types(
    spark: SparkSession, data_dir: str, types: int = 6, model_path: str | None = None
) -> DataFrame:
    """Cluster station-days into weather types by temperature, precipitation and wind."""
    series = station_series(Dataset(spark, data_dir)["observations"], *DAILY_READINGS)
    daily_features = materialise(
        aggregate_daily_weather(series)
        .select("station_number", "day", *FEATURES)
        .dropna(),
        "station-days",
    )
    model = DayTypes.fit(daily_features, types)
    model.save(spark, model_path or scratch_folder(spark, "day-types"))
    return model.apply(daily_features)


def sensor_anomaly_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each observation by its deviation from the station's usual cross-sensor and neighbour relationships."""
    data = Dataset(spark, data_dir)
    locations = get_station_locations(data["station_meta"], data.stations())
    features = sensor_anomalies.build_sensor_features(data["observations"], locations)
    model_table = StoredTable(
        spark, model_path or scratch_folder(spark, "sensor-relations")
    )
    return sensor_anomalies.score_readings(
        features, model_table.overwrite(sensor_anomalies.fit_sensor_models(features))
    )
