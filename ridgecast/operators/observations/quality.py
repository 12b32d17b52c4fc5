"""Data quality reports: cleaning losses, conflicting duplicates, register reconciliation and archive growth."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    min_by,
    struct,
    to_date,
    to_json,
    when,
    xxhash64,
)

from ridgecast.functions.aggregates import matching_condition_names
from ridgecast.functions.numbers import is_finite, nan_to_null
from ridgecast.functions.times import DAY, parse_obs_time, timestamp_ntz_lit
from ridgecast.operators.keyed import lookup
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limit,
    Limits,
    deduplicate_observations,
    mask_implausible_readings,
    parse_observation_times,
    with_default_limits,
)
from ridgecast.schemas import NUMERIC_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_KEY
from ridgecast.sources.workspace import materialise

# Maps each sensor the register can declare to the reading that indicates it is working.
SENSOR_READINGS = {
    "precip": "hourly_precip",
    "snowpack": "snowpack",
    "temp": "temp",
    "wind": "wind_speed",
}


def count_cleaning_losses(
    observations: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count raw rows per station and reading by outcome: duplicate, invalid time, missing, out of range or kept."""
    limits = with_default_limits(limits)
    has_valid_time = parse_obs_time(col("date_text"), col("time_text")).isNotNull()
    deduplicated = (
        observations.groupBy(OBSERVATION_KEY)
        .agg(
            count("*").alias("copies"),
            *(min_by(name, "ingest_seq").alias(name) for name in limits),
        )
        .withColumn("has_time", has_valid_time)
    )

    def aggregate_reading_stats(name: str, limit: Limit) -> Column:
        value = when(col("has_time"), col(name))
        rejected_value = when(limit.rejects(value), value)
        return struct(
            lit(name).alias("reading"),
            count_if(is_finite(value)).alias("present"),
            count(rejected_value).alias("out_of_range"),
            F.min(rejected_value).alias("lowest_masked"),
            F.max(rejected_value).alias("highest_masked"),
        )

    station_stats = deduplicated.groupBy("station_number").agg(
        F.sum("copies").alias("total"),
        count("*").alias("keys"),
        count_if("has_time").alias("timed"),
        array(
            *(aggregate_reading_stats(name, limit) for name, limit in limits.items())
        ).alias("tallies"),
    )
    return station_stats.select("*", inline_outer("tallies")).select(
        "station_number",
        "reading",
        "total",
        (col("total") - col("keys")).alias("repeated"),
        (col("keys") - col("timed")).alias("bad_time"),
        (col("timed") - col("present")).alias("missing"),
        "out_of_range",
        (col("present") - col("out_of_range")).alias("kept"),
        "lowest_masked",
        "highest_masked",
    )


def duplicate_conflicts(observations: DataFrame) -> DataFrame:
    """Find duplicate keys with conflicting values, i.e. corrections that deduplication discards.

    Unique keys are filtered out first by counting key hashes. Identical remaining rows are grouped into versions,
    and a column is reported if its value differs between versions. This avoids a pairwise self-join of duplicates.
    """
    value_columns = sorted(set(OBSERVATION_COLUMNS) - set(OBSERVATION_KEY))
    hashed = observations.withColumn("key_hash", xxhash64(*OBSERVATION_KEY))
    duplicate_hashes = materialise(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count"),
        "repeated-keys",
    )
    versions = (
        lookup(hashed, duplicate_hashes, ["key_hash"], spread_by="ingest_seq")
        .withColumns({name: nan_to_null(col(name)) for name in NUMERIC_COLUMNS})
        .groupBy(*OBSERVATION_KEY, *value_columns)
        .agg(F.min("ingest_seq").alias("first_seq"), count("*").alias("copies"))
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return (
        versions.groupBy(OBSERVATION_KEY)
        .agg(
            F.min("first_seq").alias("kept_seq"),
            F.sum("copies").alias("copies"),
            (F.sum("copies") - min_by("copies", "first_seq")).alias("conflicting"),
            matching_condition_names(
                {name: has_conflict(name) for name in value_columns}
            ).alias("differing_columns"),
        )
        .filter(col("conflicting") > 0)
        .select(
            "kept_seq", *OBSERVATION_KEY, "copies", "conflicting", "differing_columns"
        )
    )


def reconcile_register(
    observations: DataFrame,
    register: DataFrame,
    as_of: datetime,
    stale_after: timedelta = DAY,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare the register with observations to find unknown, silent and stale stations and incorrect sensor flags."""
    with_station_number = observations.filter(col("station_number").isNotNull())
    parsed = parse_observation_times(
        deduplicate_observations(
            with_station_number.select(
                "ingest_seq", *OBSERVATION_KEY, *SENSOR_READINGS.values()
            )
        )
    )
    station_activity = (
        mask_implausible_readings(parsed, limits)
        .groupBy("station_number")
        .agg(
            count("*").alias("readings"),
            F.max("obs_time").alias("last_time"),
            matching_condition_names(
                {sensor: count(name) > 0 for sensor, name in SENSOR_READINGS.items()}
            ).alias("working"),
        )
    )
    working_sensors = coalesce("working", array())
    declared_sensors = matching_condition_names(
        {sensor: col(f"has_{sensor}") for sensor in SENSOR_READINGS}
    )
    state = (
        when(col("name").isNull(), "unknown")
        .when(col("readings").isNull(), "silent")
        .when(col("last_time") < timestamp_ntz_lit(as_of - stale_after), "stale")
        .otherwise("reporting")
    )
    return station_activity.join(register, "station_number", "full").select(
        "station_number",
        "name",
        state.alias("state"),
        coalesce("readings", lit(0)).alias("readings"),
        "last_time",
        array_except(working_sensors, declared_sensors).alias("undeclared"),
        array_except(declared_sensors, working_sensors).alias("idle"),
    )


def estimate_archive_growth(
    observations: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct stations, distinct keys and cumulative distinct keys per arrival date.

    Only HyperLogLog sketches are shuffled; the default size has a standard error of 0.8%. The cumulative union
    processes just one sketch per calendar day.
    """
    key = to_json(array(*OBSERVATION_KEY))
    daily_sketches = observations.groupBy(to_date("received_at").alias("day")).agg(
        count("*").alias("raw_rows"),
        # HLL sketches ignore empty strings, so add a prefix to count an empty station number too.
        hll_sketch_agg(concat(lit("#"), "station_number"), sketch_bits).alias(
            "stations"
        ),
        hll_sketch_agg(key, sketch_bits).alias("keys"),
    )
    return daily_sketches.select(
        "day",
        "raw_rows",
        hll_sketch_estimate("stations").alias("stations"),
        hll_sketch_estimate("keys").alias("day_keys"),
        hll_sketch_estimate(hll_union_agg("keys").over(Window.orderBy("day"))).alias(
            "archive_keys"
        ),
    )
