"""A stored table of daily weather per station, updated incrementally as late uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from ridgecast.operators.keyed import deduplicate_by_key
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    station_series,
)
from ridgecast.operators.observations.climate import (
    DAILY_READINGS,
    aggregate_daily_weather,
)
from ridgecast.sources.stored_table import StoredTable, partition_by_day

_STATION_DAY_KEY = ["station_number", "day"]


class DailyWeather:
    """Stores cleaned readings alongside the daily aggregates, as a late row may duplicate an existing timestamp."""

    def __init__(self, spark: SparkSession, path: str, limits: Limits = DEFAULT_LIMITS):
        self._readings = StoredTable(spark, f"{path}/readings", partition_by_day("day"))
        self._days = StoredTable(spark, f"{path}/days", partition_by_day("day"))
        self._limits = limits

    def load(self, observations: DataFrame, load_no: int | None = None) -> None:
        """Recompute and upsert only the station days affected by the observations.

        The daily upsert is idempotent. If ``load_no`` is given, a replayed batch is not appended again either.
        """
        series = station_series(observations, *DAILY_READINGS, limits=self._limits)
        appended = self._readings.append(
            series.withColumn("day", to_date("obs_time")), batch_id=load_no
        )
        affected_keys = appended.rows.select(_STATION_DAY_KEY).distinct()
        readings = self._readings.read(appended.parts).join(
            affected_keys, _STATION_DAY_KEY, "left_semi"
        )
        daily_weather = aggregate_daily_weather(
            deduplicate_by_key(readings, ["station_number", "obs_time"], "ingest_seq")
        )
        self._days.upsert(
            daily_weather, affected_keys, appended.parts, batch_id=load_no
        )

    def read(self) -> DataFrame:
        return self._days.read()
