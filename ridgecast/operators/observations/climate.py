"""Daily, monthly, wind sector and quantile statistics for station time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    grouping_id,
    inline_outer,
    lit,
    percentile_approx,
    radians,
    struct,
    to_date,
    trunc,
    try_divide,
)

from ridgecast.functions.aggregates import latest_non_null
from ridgecast.functions.wind import CLASS_LIMITS_KMH, compass_sector, wind_class
from ridgecast.operators.keyed import lookup
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    clean_observations,
    station_series,
)
from ridgecast.schemas import READINGS

DAILY_READINGS = [
    "temp_max",
    "temp",
    "temp_min",
    "wind_speed",
    "wind_max",
    "snowpack",
    "hourly_precip",
]


def aggregate_daily_weather(series: DataFrame) -> DataFrame:
    """Compute extremes, means, total precipitation and the latest snowpack per station and day."""
    return series.groupBy("station_number", to_date("obs_time").alias("day")).agg(
        count("*").alias("readings"),
        F.max("temp_max").alias("tmax"),
        F.min("temp_min").alias("tmin"),
        avg("temp").alias("temp_mean"),
        F.sum("hourly_precip").alias("precip"),
        avg("wind_speed").alias("wind_mean"),
        F.max("wind_max").alias("gust"),
        latest_non_null("snowpack").alias("snowpack"),
    )


def climate_rollup(series: DataFrame) -> DataFrame:
    """Aggregate climate metrics at the station-month, station, month and network levels.

    Pre-aggregating by station and day reduces the rows the cube expands and avoids a distinct count.
    """
    daily_stats = series.groupBy(
        "station_number", to_date("obs_time").alias("day")
    ).agg(
        count("*").alias("readings"),
        F.max("temp_max").alias("tmax"),
        F.min("temp_min").alias("tmin"),
        F.max("wind_max").alias("gust"),
        F.sum("hourly_precip").alias("precip"),
        F.sum("temp").alias("temp_sum"),
        count("temp").alias("temps"),
    )
    level = get(
        lit(["station_month", "station", "month", "network"]), grouping_id().cast("int")
    )
    metrics = {
        "readings": F.sum("readings"),
        "station_days": count("*"),
        "frost_days": count_if(col("tmin") < 0),
        "tmax": F.max("tmax"),
        "tmin": F.min("tmin"),
        "gust": F.max("gust"),
        "precip": F.sum("precip"),
        "temp_mean": try_divide(F.sum("temp_sum"), F.sum("temps")),
    }
    return (
        daily_stats.withColumn("month", trunc("day", "month"))
        .cube("station_number", "month")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "station_number", "month", *metrics)
    )


def wind_polar_points(
    observations: DataFrame, register: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return polar plot points (direction in radians and speed) for stations with a declared wind sensor."""
    return clean_observations(
        _filter_wind_stations(observations, register), register, limits
    ).select(
        "ingest_seq",
        "name",
        "obs_time",
        radians("wind_dir").alias("theta"),
        "wind_speed",
    )


def wind_rose(
    observations: DataFrame, register: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute frequency and mean speed by compass sector and wind class for stations with a declared wind sensor."""
    return (
        station_series(
            _filter_wind_stations(observations, register),
            "wind_dir",
            "wind_speed",
            limits=limits,
        )
        .dropna(subset=["wind_dir", "wind_speed"])
        .groupBy(
            "station_number",
            compass_sector(col("wind_dir")).alias("sector"),
            wind_class(col("wind_speed"), CLASS_LIMITS_KMH).alias("wind_class"),
        )
        .agg(count("*").alias("readings"), avg("wind_speed").alias("mean_speed"))
        .withColumn(
            "share",
            col("readings")
            / F.sum("readings").over(Window.partitionBy("station_number")),
        )
    )


def _filter_wind_stations(observations: DataFrame, register: DataFrame) -> DataFrame:
    """Keep rows from stations with a wind sensor. Applied first to avoid deduplicating other stations' rows."""
    wind_stations = register.filter("has_wind").select("station_number")
    return lookup(
        observations,
        wind_stations,
        ["station_number"],
        spread_by="ingest_seq",
        how="left_semi",
    )


def estimate_reading_quantiles(series: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per station and reading, with a rank error of about 1 / accuracy."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    sketches = [
        struct(
            lit(name).alias("reading"),
            count(name).alias("readings"),
            percentile_approx(name, list(probabilities.values()), accuracy).alias(
                "quantiles"
            ),
        )
        for name in READINGS
    ]
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(probabilities)
    )
    return (
        series.groupBy("station_number")
        .agg(array(*sketches).alias("sketches"))
        .select("station_number", inline_outer("sketches"))
        .filter(col("readings") > 0)
        .select("station_number", "reading", "readings", *quantiles)
    )
