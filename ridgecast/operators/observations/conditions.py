"""Summaries of the latest conditions at each station."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline_outer,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ridgecast.functions.aggregates import (
    earliest_non_null,
    latest_non_null,
    time_if_not_null,
)
from ridgecast.functions.times import DAY, minutes_between, timestamp_ntz_lit
from ridgecast.operators.keyed import deduplicate_by_key, lookup
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    deduplicate_observations,
    mask_implausible_readings,
    get_registered_observations,
)
from ridgecast.schemas import READINGS
from ridgecast.sources.workspace import materialise

SUMMARY_READINGS = ["temp_max", "temp", "temp_min", "hourly_precip", "snowpack"]

# Summary sheet columns. hn24, rain24, ws, wd and std are not computed and are always null.
SHEET_COLUMNS = [
    "station",
    "tmax",
    "tpres",
    "tmin",
    "hn24swe",
    "hn24",
    "rain24",
    "hs",
    "hsdelta",
    "ws",
    "wd",
    "std",
]


def select_boundary_rows(
    observations: DataFrame, station_column: str = "name"
) -> DataFrame:
    """Select each station's first ingested row and the rows at its latest timestamp.

    The latest conditions depend only on these rows. Later input cannot make a dropped row relevant, so they are the
    only state a streaming job needs to keep.
    """
    bounds = observations.groupBy(station_column).agg(
        F.max("obs_time").alias("last_time"), F.min("ingest_seq").alias("first_seq")
    )
    is_boundary = (col("obs_time") == col("last_time")) | (
        col("ingest_seq") == col("first_seq")
    )
    with_bounds = lookup(
        observations,
        materialise(bounds, "series-ends"),
        [station_column],
        spread_by="ingest_seq",
    )
    return deduplicate_observations(
        with_bounds.filter(is_boundary).select(observations.columns)
    )


def compute_latest_conditions(
    boundary_rows: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the latest readings and the snowpack change since the first row, per station name.

    'First' always refers to ingestion order, which may differ from observation time order.
    """
    per_timestamp = (
        mask_implausible_readings(boundary_rows, limits)
        .groupBy("name", "obs_time")
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            min_by("temp", "ingest_seq").alias("tpres"),
            min_by("snowpack", "ingest_seq").alias("hs"),
            *_temp_and_precip_aggregates(),
        )
    )
    return per_timestamp.groupBy(col("name").alias("station")).agg(
        F.max("obs_time").alias("last_time"),
        *(
            max_by(name, "obs_time").alias(name)
            for name in ("tmax", "tpres", "tmin", "hn24swe", "hs")
        ),
        (max_by("hs", "obs_time") - min_by("hs", "first_seq")).alias("hsdelta"),
    )


def build_summary_sheet(
    observations: DataFrame, register: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the latest conditions of each registered station in the summary sheet schema."""
    conditions = compute_latest_conditions(
        select_boundary_rows(
            get_registered_observations(observations, register, *SUMMARY_READINGS)
        ),
        limits,
    )
    null_columns = {
        name: lit(None).cast("double")
        for name in SHEET_COLUMNS
        if name not in conditions.columns
    }
    return conditions.withColumns(null_columns).select(SHEET_COLUMNS)


def summarise_period(
    observations: DataFrame,
    register: DataFrame,
    period: timedelta = DAY,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Summarise each registered station over the ``period`` ending at its latest observation.

    Older rows are filtered out before deduplication, so only that period is shuffled.
    """
    registered = get_registered_observations(observations, register, *SUMMARY_READINGS)
    last_times = materialise(
        registered.groupBy("name").agg(F.max("obs_time").alias("last_time")),
        "last-times",
    )
    recent = (
        lookup(registered, last_times, ["name"], spread_by="ingest_seq")
        .filter(col("obs_time") > col("last_time") - lit(period))
        .select("name", "obs_time", "ingest_seq", *SUMMARY_READINGS)
    )
    snowpack_change = latest_non_null("snowpack") - earliest_non_null("snowpack")
    return (
        mask_implausible_readings(
            deduplicate_by_key(recent, ["name", "obs_time"], "ingest_seq"), limits
        )
        .groupBy(col("name").alias("station"))
        .agg(
            F.max("obs_time").alias("last_time"),
            count("*").alias("readings"),
            max_by("temp", "obs_time").alias("tpres"),
            max_by("snowpack", "obs_time").alias("hs"),
            when(count("snowpack") > 1, snowpack_change).alias("hsdelta"),
            *_temp_and_precip_aggregates(),
        )
        .select(
            "station",
            "last_time",
            "readings",
            "tmax",
            "tpres",
            "tmin",
            "hn24swe",
            "hs",
            "hsdelta",
        )
    )


def _temp_and_precip_aggregates() -> list[Column]:
    return [
        F.max("temp_max").alias("tmax"),
        F.min("temp_min").alias("tmin"),
        F.sum("hourly_precip").alias("hn24swe"),
    ]


def latest_valid_readings(
    series: DataFrame, register: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest non-null value per station and reading at or before ``as_of``, with its age in minutes."""
    as_of_time = timestamp_ntz_lit(as_of)
    latest_readings = [
        struct(
            lit(name).alias("reading"),
            latest_non_null(name).alias("value"),
            F.max(time_if_not_null(name)).alias("obs_time"),
        )
        for name in READINGS
    ]
    return (
        series.filter(col("obs_time") <= as_of_time)
        .groupBy("station_number")
        .agg(array(*latest_readings).alias("latest"))
        .join(register, "station_number", "left")
        .select("station_number", "name", inline_outer("latest"))
        .filter(col("value").isNotNull())
        .select("station_number", "reading", "name", "value", "obs_time")
        .withColumn("age_minutes", minutes_between(col("obs_time"), as_of_time))
    )
