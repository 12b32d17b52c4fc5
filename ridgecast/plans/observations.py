"""The observation job and queries over station observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgecast.functions.times import timestamp_ntz_lit
from ridgecast.jobs.daily_weather import DailyWeather
from ridgecast.jobs.observations import archive_uploads, run_observations
from ridgecast.operators import spatial
from ridgecast.operators.observations import (
    areas,
    climate,
    conditions,
    outliers,
    parsing,
    quality,
    sequences,
)
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    clean_observations,
    station_series,
)
from ridgecast.plans.defaults import CUTOFF, OBSERVATIONS_AS_OF
from ridgecast.schemas import READINGS
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.replay import restore_uploads
from ridgecast.sources.workspace import scratch_folder


def observation_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, whose headers vary, into one typed table."""
    return (
        restore_uploads(Dataset(spark, data_dir)["observation_files"])
        .scan()
        .drop("modified_at")
    )


def observation_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each uploaded file before merging for header drift, mismatched field counts and unparseable numbers."""
    files = Dataset(spark, data_dir)["observation_files"]
    return parsing.audit_files(
        files.select("file_path"), parsing.split_records(parsing.split_lines(files))
    )


def observation_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the upload folder into the archive and return the result, with one raw row per key."""
    data = Dataset(spark, data_dir)
    uploads = restore_uploads(data["observation_files"])
    archive = archive_uploads(
        uploads, scratch_folder(spark, "archive"), history=data["observations"]
    )
    return archive.read().drop("ingest_seq")


def observation_summary(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Run the full observation job on the upload folder and return each named station's latest conditions."""
    data = Dataset(spark, data_dir)
    uploads = restore_uploads(data["observation_files"])
    archive_dir = scratch_folder(spark, "archive")
    return run_observations(
        uploads, archive_dir, data["station_meta"], limits, history=data["observations"]
    ).summary


def observation_clean(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return deduplicated, timestamped and labelled observations for analysis, with implausible readings masked."""
    data = Dataset(spark, data_dir)
    return clean_observations(data["observations"], data["station_meta"], limits)


def wind_polar_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polar wind plot points for stations with a declared wind sensor."""
    data = Dataset(spark, data_dir)
    return climate.wind_polar_points(data["observations"], data["station_meta"])


def observation_quality(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the values dropped, masked and retained by cleaning, per station and reading."""
    return quality.count_cleaning_losses(
        Dataset(spark, data_dir)["observations"], limits
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations with conflicting values, which deduplication silently discards."""
    return quality.duplicate_conflicts(Dataset(spark, data_dir)["observations"])


def station_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = OBSERVATIONS_AS_OF
) -> DataFrame:
    """Reconcile metadata with observations to find unknown, non-reporting or stale stations and wrong sensor flags."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_register(data["observations"], data["station_meta"], as_of)


def archive_growth_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reporting station count, distinct observations received and archive size for each day."""
    return quality.estimate_archive_growth(Dataset(spark, data_dir)["observations"])


def latest_valid_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = OBSERVATIONS_AS_OF
) -> DataFrame:
    """Return the last valid value and its age per station and reading, as a fallback for nulls in the latest row."""
    station_meta = Dataset(spark, data_dir)["station_meta"]
    return conditions.latest_valid_readings(
        _series(spark, data_dir, *READINGS), station_meta, as_of
    )


def station_summary_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each named station's last 24 hours rather than only its latest observation."""
    data = Dataset(spark, data_dir)
    return conditions.summarise_period(data["observations"], data["station_meta"])


def observation_daily(
    spark: SparkSession, data_dir: str, second_load_from: datetime = CUTOFF
) -> DataFrame:
    """Build the per-station daily weather table in two incremental loads, the second updating days from the first."""
    observations = Dataset(spark, data_dir)["observations"]
    daily_table = DailyWeather(spark, scratch_folder(spark, "daily-weather"))
    is_first_load = col("received_at") < timestamp_ntz_lit(second_load_from)
    daily_table.load(observations.filter(is_first_load), load_no=1)
    daily_table.load(observations.filter(~is_first_load), load_no=2)
    return daily_table.read()


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, precipitation and wind by station and month, with subtotals and network-wide totals."""
    return climate.climate_rollup(_series(spark, data_dir, *climate.DAILY_READINGS))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wind observations by compass sector and wind class."""
    data = Dataset(spark, data_dir)
    return climate.wind_rose(data["observations"], data["station_meta"])


def reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per station and reading, as a basis for station-specific plausibility limits."""
    return climate.estimate_reading_quantiles(_series(spark, data_dir, *READINGS))


def rolling_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour and 72-hour precipitation and 24-hour snowpack change for each observation."""
    return sequences.compute_rolling_precip(
        _series(spark, data_dir, "hourly_precip", "snowpack")
    )


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms in each station's time series, with their total precipitation, peak gust and snowpack gain."""
    return sequences.storm_events(
        _series(spark, data_dir, "hourly_precip", "wind_max", "snowpack")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's time series, relative to its own logging interval."""
    return sequences.reporting_gaps(_series(spark, data_dir))


def hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample station temperatures to a common hourly grid, interpolating across short gaps."""
    return sequences.hourly_temperature(_series(spark, data_dir, "temp"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect thermometers and anemometers stuck at a constant value, which range checks cannot catch."""
    return sequences.stuck_sensors(_series(spark, data_dir, "temp", "wind_speed"))


def gauge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily reported precipitation with the storage gauge's running total."""
    return sequences.gauge_check(
        _series(spark, data_dir, "hourly_precip", "precip_gauge_total")
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature spikes that pass range checks by sigma clipping each station-day until convergence."""
    return outliers.find_sigma_clip_outliers(_series(spark, data_dir, "temp"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that are inconsistent with concurrent readings at nearby stations."""
    data = Dataset(spark, data_dir)
    locations = outliers.get_station_locations(data["station_meta"], data.stations())
    return outliers.find_neighbour_outliers(_series(spark, data_dir, "temp"), locations)


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into areas: connected components of stations within each other's request bounding box."""
    return spatial.cluster_stations(Dataset(spark, data_dir).stations())


def freezing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's hourly freezing level and inversions from its stations at different elevations."""
    data = Dataset(spark, data_dir)
    return areas.estimate_freezing_levels(
        data["observations"], data["station_meta"], station_groups(spark, data_dir)
    )


def temperature_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures during each station's long outages from its best-matching nearby station."""
    data = Dataset(spark, data_dir)
    locations = outliers.get_station_locations(data["station_meta"], data.stations())
    return areas.impute_outage_temperatures(_series(spark, data_dir, "temp"), locations)


def _series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return station_series(Dataset(spark, data_dir)["observations"], *columns)
