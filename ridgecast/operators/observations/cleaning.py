"""Clean archived observations for analysis."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ridgecast.functions.numbers import is_finite
from ridgecast.functions.times import format_hhmm, parse_obs_time
from ridgecast.operators.keyed import deduplicate_by_key, lookup, with_expensive_column
from ridgecast.schemas import OBSERVATION_KEY, READINGS, SENSOR_FLAGS

ANALYSIS_COLUMNS = [
    "ingest_seq",
    "station_number",
    "station_name",
    "date_text",
    "time_text",
    *READINGS,
]


@dataclass(frozen=True)
class Limit:
    """The inclusive plausible range of a reading and the replacement for out-of-range values."""

    low: float = float("-inf")
    high: float = float("inf")
    replacement: float | None = None

    def rejects(self, value: Column) -> Column:
        return is_finite(value) & ~value.between(self.low, self.high)

    def apply(self, value: Column) -> Column:
        masked_value = when(value.between(self.low, self.high), value).otherwise(
            self.replacement
        )
        return when(is_finite(value), masked_value)


# Limits keyed by reading name. Omitted readings use their defaults.
Limits = Mapping[str, Limit]

# Plausible ranges in degrees Celsius, km/h, degrees, cm and mm. Colder climates need a lower bound below -30.
DEFAULT_LIMITS: Limits = MappingProxyType(
    {
        "temp_max": Limit(low=-30),
        "temp": Limit(low=-30),
        "temp_min": Limit(low=-30),
        "wind_speed": Limit(low=0),
        "wind_max": Limit(low=0, high=150),
        "wind_dir": Limit(low=0),
        "wind_dir_sd": Limit(low=0),
        "snowpack": Limit(low=0),
        "new_snow": Limit(low=0),
        "hourly_precip": Limit(low=0, replacement=0.0),
        "new_precip": Limit(low=0),
    }
)


def with_default_limits(limits: Limits) -> Limits:
    return {**DEFAULT_LIMITS, **limits}


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the first ingested row per station number, date text and time text, compared as raw strings."""
    return deduplicate_by_key(observations, OBSERVATION_KEY, "ingest_seq")


def parse_observation_times(observations: DataFrame) -> DataFrame:
    """Add ``obs_time`` and drop rows whose date and time text do not parse to a valid timestamp."""
    obs_time = parse_obs_time(col("date_text"), col("time_text"))
    return with_expensive_column(observations, "obs_time", obs_time).filter(
        col("obs_time").isNotNull()
    )


def mask_implausible_readings(
    observations: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Replace individual implausible readings without dropping any rows."""
    applicable_limits = {
        name: limit
        for name, limit in with_default_limits(limits).items()
        if name in observations.columns
    }
    return observations.withColumns(
        {name: limit.apply(col(name)) for name, limit in applicable_limits.items()}
    )


def join_station_metadata(observations: DataFrame, register: DataFrame) -> DataFrame:
    """Left join the station name and sensor flags from the register. Unregistered stations get nulls."""
    metadata = register.select("station_number", "name", *SENSOR_FLAGS)
    return lookup(
        observations, metadata, ["station_number"], spread_by="ingest_seq", how="left"
    )


def clean_observations(
    observations: DataFrame, register: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the analysis table: deduplicate, drop invalid times, mask implausible readings and add station metadata."""
    cleaned = mask_implausible_readings(
        parse_observation_times(
            deduplicate_observations(observations.select(ANALYSIS_COLUMNS))
        ),
        limits,
    )
    return join_station_metadata(cleaned, register).select(
        *ANALYSIS_COLUMNS,
        "obs_time",
        format_hhmm(col("obs_time")).alias("hhmm"),
        "name",
        *SENSOR_FLAGS,
    )


def get_registered_observations(
    observations: DataFrame, register: DataFrame, *columns: str
) -> DataFrame:
    """Return registered stations' rows with valid timestamps, including ``name`` and ``columns``. Keeps duplicates."""
    parsed = parse_observation_times(
        observations.select("ingest_seq", *OBSERVATION_KEY, *columns)
    )
    return lookup(
        parsed,
        register.select("station_number", "name"),
        ["station_number"],
        spread_by="ingest_seq",
    )


def station_series(
    observations: DataFrame, *columns: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the first ingested row per ``station_number`` and ``obs_time``, with the given columns cleaned.

    The first row for a timestamp is also the first for its raw date and time text, so one aggregation deduplicates
    on both keys. Timestamps have minute precision, so the result has at most 1,440 rows per station and day.
    """
    with_station_number = observations.filter(col("station_number").isNotNull())
    parsed = parse_observation_times(with_station_number).select(
        "station_number", "obs_time", "ingest_seq", *columns
    )
    return mask_implausible_readings(
        deduplicate_by_key(parsed, ["station_number", "obs_time"], "ingest_seq"), limits
    )
