"""Per-station time series operators: rolling totals, storm events, gaps, resampling and stuck sensors.

The input comes from ``cleaning.station_series``. Row-level windows span a few days at most; windows
partitioned by station alone process only a few summary rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    mode,
    posexplode,
    row_number,
    struct,
    to_date,
    when,
)

from ridgecast.functions.aggregates import earliest_non_null, latest_non_null
from ridgecast.functions.numbers import exact_difference, exact_sum, finite_or_null
from ridgecast.functions.times import (
    DAY,
    HOUR,
    floor_time,
    minutes_between,
    periods_between,
)
from ridgecast.operators.keyed import lookup
from ridgecast.operators.timeline import TrailingWindow, with_previous_row
from ridgecast.sources.workspace import materialise

_STATION_KEY = ["station_number"]


def compute_rolling_precip(series: DataFrame) -> DataFrame:
    """Compute rolling 24- and 72-hour precipitation and the 24-hour snowpack change for each row."""
    trailing = TrailingWindow(_STATION_KEY, "obs_time", reach=3 * DAY)
    metrics = {
        "precip_24h": trailing.exact_sum("hourly_precip", DAY),
        "precip_72h": trailing.exact_sum("hourly_precip", 3 * DAY),
        "readings_24h": trailing.count("hourly_precip", DAY),
        "snowpack_change": col("snowpack") - trailing.value_before("snowpack", DAY),
    }
    return trailing.apply(series, **metrics).select(
        "station_number", "obs_time", *metrics
    )


def storm_events(series: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Sessionise wet rows at most ``max_gap`` apart into storms, with precipitation, peak gust and snowpack gain."""
    asc_window = Window.partitionBy(_STATION_KEY).orderBy("start_time")
    desc_window = Window.partitionBy(_STATION_KEY).orderBy(desc("start_time"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_wet_end = F.max(when(col("wet"), col("end_time"))).over(preceding_window)
    next_wet_start = F.min(when(col("wet"), col("start_time"))).over(desc_window)
    gain = latest_non_null("last_snowpack", "start_time") - earliest_non_null(
        "first_snowpack", "start_time"
    )
    return (
        _aggregate_wet_dry_segments(series, max_gap)
        .withColumn(
            "goes_on",
            coalesce(next_wet_start - prev_wet_end <= lit(max_gap), lit(False)),
        )
        .filter(col("wet") | col("goes_on"))
        .withColumn("storm", count_if(~col("goes_on")).over(asc_window))
        .groupBy("station_number", "storm")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("wet_readings").alias("wet_readings"),
            F.sum("precip").alias("precip"),
            F.max("gust").alias("gust"),
            when(F.sum("snowpacks") > 1, gain).alias("snowpack_gain"),
        )
        .drop("storm")
    )


def _aggregate_wet_dry_segments(series: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate each ``max_gap`` time slot into a segment spanning its wet rows and a dry segment on each side.

    A storm cannot start or end inside a segment.
    """
    slot_window = Window.partitionBy("station_number", "slot")
    is_wet = col("hourly_precip") > 0
    wet_time = when(is_wet, col("obs_time"))
    segment = (
        when(col("obs_time") < F.min(wet_time).over(slot_window), "before")
        .when(col("obs_time") <= F.max(wet_time).over(slot_window), "inside")
        .otherwise("after")
    )
    return (
        series.withColumn("slot", floor_time(col("obs_time"), max_gap))
        .withColumn("side", segment)
        .groupBy("station_number", "slot", "side")
        .agg(
            F.min("obs_time").alias("start_time"),
            F.max("obs_time").alias("end_time"),
            count_if(is_wet).alias("wet_readings"),
            F.sum(when(is_wet, col("hourly_precip"))).alias("precip"),
            F.max("wind_max").alias("gust"),
            count("snowpack").alias("snowpacks"),
            earliest_non_null("snowpack").alias("first_snowpack"),
            latest_non_null("snowpack").alias("last_snowpack"),
        )
        .withColumn("wet", col("side") == "inside")
    )


def reporting_gaps(series: DataFrame) -> DataFrame:
    """Find gaps longer than twice the station's most frequent interval and count the missed readings in each."""
    intervals = with_previous_row(
        series.select("station_number", "obs_time"), _STATION_KEY, "obs_time"
    ).select(
        "station_number",
        col("previous.obs_time").alias("gap_start"),
        col("obs_time").alias("gap_end"),
        minutes_between(col("previous.obs_time"), col("obs_time")).alias("gap_minutes"),
    )
    materialised = materialise(intervals, "intervals")
    modes = materialised.groupBy(_STATION_KEY).agg(
        mode("gap_minutes", deterministic=True).alias("usual_minutes")
    )
    return (
        lookup(
            materialised,
            materialise(modes, "usual-intervals"),
            _STATION_KEY,
            spread_by="gap_end",
        )
        .filter(col("gap_minutes") > 2 * col("usual_minutes"))
        .withColumn("missed", ceil(col("gap_minutes") / col("usual_minutes")) - 1)
    )


def hourly_temperature(series: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Resample temperature to whole hours, interpolating linearly between readings at most ``max_gap`` apart."""
    measured = series.select("station_number", "obs_time", "temp").dropna()
    obs_time = col("obs_time")
    prev_time = col("previous.obs_time")
    hour = col("hour_time")
    last_hour = floor_time(obs_time, HOUR)
    gap_hours = periods_between(floor_time(prev_time, HOUR), last_hour, HOUR).cast(
        "int"
    )
    num_hours = when(obs_time - prev_time <= lit(max_gap), gap_hours).otherwise(
        (obs_time == last_hour).cast("int")
    )
    weight = minutes_between(prev_time, hour) / minutes_between(prev_time, obs_time)
    interpolated_temp = (
        col("previous.temp") + (col("temp") - col("previous.temp")) * weight
    )
    return (
        with_previous_row(measured, _STATION_KEY, "obs_time", "temp")
        .select(
            "*",
            posexplode(array_repeat(last_hour, num_hours)).alias(
                "hours_back", "last_hour"
            ),
        )
        .withColumn("hour_time", col("last_hour") - lit(HOUR) * col("hours_back"))
        .select(
            "station_number",
            "hour_time",
            when(hour == obs_time, col("temp"))
            .otherwise(interpolated_temp)
            .alias("temp"),
            (hour != obs_time).alias("interpolated"),
        )
    )


def stuck_sensors(
    series: DataFrame,
    readings: Sequence[str] = ("temp", "wind_speed"),
    min_values: int = 4,
    min_duration: timedelta = 6 * HOUR,
) -> DataFrame:
    """Find runs of at least ``min_values`` identical sensor values that last at least ``min_duration``.

    Runs are detected per day. Short runs in the middle of a day are filtered out early; runs at a day boundary are
    merged with adjacent ones first. Most values differ from the previous one, so each run is derived from its first
    and last rows with window functions: a groupBy would hold an entry in memory for nearly every value.
    """
    sensor_key = ["station_number", "reading"]
    unpivoted = series.unpivot(
        ["station_number", "obs_time"], list(readings), "reading", "value"
    ).dropna()
    day_window = Window.partitionBy(*sensor_key, "day").orderBy("obs_time")
    meets_min_duration = col("end_time") - col("start_time") >= lit(min_duration)
    is_run_start, is_run_end = (
        ~col("value").eqNullSafe(col(adjacent))
        for adjacent in ("previous", "following")
    )
    row = struct("obs_time", "value", "place")
    daily_runs = (
        unpivoted.withColumn("day", to_date("obs_time"))
        .withColumns(
            {
                "previous": lag("value").over(day_window),
                "following": lead("value").over(day_window),
            }
        )
        .withColumn("place", row_number().over(day_window))
        .filter(is_run_start | is_run_end)
        .withColumn(
            "opener", when(is_run_start, row).otherwise(lag(row).over(day_window))
        )
        .filter(is_run_end)
        .select(
            *sensor_key,
            col("opener.obs_time").alias("start_time"),
            col("obs_time").alias("end_time"),
            "opener.value",
            (col("place") - col("opener.place") + 1).alias("readings"),
            (col("opener.place") == 1).alias("opens_day"),
            col("following").isNull().alias("closes_day"),
        )
        .filter(col("opens_day") | col("closes_day") | meets_min_duration)
    )
    sensor_window = Window.partitionBy(sensor_key).orderBy("start_time")
    continues_run = col("opens_day") & col("value").eqNullSafe(
        lag("value").over(sensor_window)
    )
    return (
        daily_runs.withColumn("goes_on", continues_run)
        .withColumn("spell", count_if(~col("goes_on")).over(sensor_window))
        .groupBy(*sensor_key, "spell")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.max("value").alias("value"),
            F.sum("readings").alias("readings"),
        )
        .filter(meets_min_duration & (col("readings") >= min_values))
        .drop("spell")
    )


def gauge_check(series: DataFrame, reset_threshold: float = 5.0) -> DataFrame:
    """Compare storage gauge accumulation with reported precipitation per station and day.

    A drop of more than ``reset_threshold`` means the gauge was emptied, so the new total is used as the increment.
    """
    # Partition rows without a total separately, so they don't affect the increments but still count towards the day.
    gauge_readings = series.select(
        "station_number",
        "obs_time",
        "hourly_precip",
        finite_or_null(col("precip_gauge_total")).alias("total"),
    ).withColumn("has_total", col("total").isNotNull())
    is_reset = col("change") < -reset_threshold
    return (
        with_previous_row(
            gauge_readings, ["station_number", "has_total"], "obs_time", "total"
        )
        .withColumn("change", exact_difference(col("total"), col("previous.total")))
        .withColumn("catch", when(is_reset, col("total")).otherwise(col("change")))
        .groupBy("station_number", to_date("obs_time").alias("day"))
        .agg(
            exact_sum(col("catch")).alias("gauge_mm"),
            count_if(is_reset).alias("emptyings"),
            F.sum("hourly_precip").alias("reported_mm"),
        )
        .filter(col("gauge_mm").isNotNull())
    )
