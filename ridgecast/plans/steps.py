"""Individual job steps, for running or debugging a single rule or stage in isolation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank

from ridgecast.catalogue import Catalogue
from ridgecast.jobs.observations import ObservationArchive
from ridgecast.jobs.telemetry import run_telemetry
from ridgecast.operators.forecast.daily import compute_non_null_daily_values
from ridgecast.operators.forecast.stations import with_rejection_reason
from ridgecast.operators.observations.cleaning import (
    deduplicate_observations,
    mask_implausible_readings,
    get_registered_observations,
)
from ridgecast.operators.observations.conditions import (
    select_boundary_rows,
    build_summary_sheet,
)
from ridgecast.operators.telemetry import parse_responses, explode_record_fields
from ridgecast.plans.defaults import LAST_PULL, WIND_DIRECTION, WIND_SPEED
from ridgecast.schemas import READINGS
from ridgecast.session import allow_duplicate_json_keys
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.lists import read_station_list
from ridgecast.sources.telemetry_service import RecordedTelemetryService
from ridgecast.sources.uploads import UploadFolder
from ridgecast.sources.workspace import scratch_folder


def station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the CSV station list, with a rejection reason for those excluded from the forecast."""
    return with_rejection_reason(
        read_station_list(spark, Dataset(spark, data_dir).export_station_list())
    ).drop("line_no")


def daily_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily minimum and maximum of the temperature and wind chill layers, for days with samples."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "min_max").drop(
        "value_text"
    )


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of the pressure and humidity layers."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "mean").drop("value_text")


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sum of the rain layer."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "total").drop("value_text")


def daily_snow_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily snowfall to depth at snow densities of 5% and 10%."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "snow_depth").drop(
        "value_text"
    )


def day_ending_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day (midnight) values of layers that are already aggregated over 24 hours."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "snapshot").drop(
        "value_text"
    )


def prevailing_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the more frequent of each station's two wind direction labels per day, or both on a tie."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "wind_direction").drop(
        "value_num"
    )


def prevailing_wind_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent wind classes for each day."""
    return _compute_stats_for_rule(Dataset(spark, data_dir), "wind_class").drop(
        "value_num"
    )


def daily_raw_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily modes of wind direction and speed, without binning or rounding."""
    catalogue = Catalogue(()).with_rules(
        dict.fromkeys([WIND_DIRECTION, WIND_SPEED], "raw_mode")
    )
    return compute_non_null_daily_values(
        Dataset(spark, data_dir)["forecast_samples"], catalogue
    ).drop("value_num")


def _compute_stats_for_rule(data: Dataset, rule: str) -> DataFrame:
    return compute_non_null_daily_values(
        data["forecast_samples"], data.catalogue().having(rule), data.stations()
    )


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the first raw row per key with all its columns."""
    return deduplicate_observations(Dataset(spark, data_dir)["observations"])


def archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observation archive as CSV with the upload headers and read it back."""
    archive = ObservationArchive(spark, scratch_folder(spark, "archive"))
    export_dir = scratch_folder(spark, "export")
    archive.import_history(Dataset(spark, data_dir)["observations"])
    archive.export_csv(export_dir)
    return (
        UploadFolder(spark, export_dir)
        .scan()
        .drop("file_path", "modified_at", "row_no")
    )


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows at each named station's latest timestamp, which are used to build its summary."""
    data = Dataset(spark, data_dir)
    boundary_rows = select_boundary_rows(
        get_registered_observations(
            data["observations"], data["station_meta"], *READINGS
        )
    )
    ranked = boundary_rows.withColumn(
        "age", rank().over(Window.partitionBy("name").orderBy(desc("obs_time")))
    )
    return mask_implausible_readings(ranked.filter("age = 1")).select(
        "ingest_seq", "name", "station_number", "obs_time", *READINGS
    )


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary sheet from observations already ingested, without merging the upload folder first."""
    data = Dataset(spark, data_dir)
    return build_summary_sheet(data["observations"], data["station_meta"])


def fetch_telemetry(
    spark: SparkSession, data_dir: str, end_time: datetime = LAST_PULL
) -> DataFrame:
    """Run the telemetry job once, fetching each listed logger's records for the two hours before ``end_time``."""
    data = Dataset(spark, data_dir)
    service = RecordedTelemetryService(data["telemetry_responses"])
    return run_telemetry(
        data["telemetry_stations"],
        end_time,
        service,
        scratch_folder(spark, "telemetry"),
    )


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode telemetry records into their JSON fields, including those omitted from the typed records table."""
    allow_duplicate_json_keys(spark)
    return explode_record_fields(
        parse_responses(Dataset(spark, data_dir)["telemetry_responses"])
    )
