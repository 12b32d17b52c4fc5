"""A stored table with the latest forecast value for each station, layer and valid time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    size,
    when,
)

from ridgecast.functions.numbers import is_finite
from ridgecast.operators.keyed import keep_latest_by_key
from ridgecast.sources.stored_table import StoredTable, partition_by_day

_KEY = ["station", "layer", "valid_time"]
_SCHEMA = "station string, layer string, valid_time timestamp_ntz, value double, run_dates array<date>"


class LatestForecastTable:
    """Latest forecast values, upserted one run at a time by overwriting only the affected day partitions.

    Each row tracks the runs that had a value for it, so upserts are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by_day("valid_time"), _SCHEMA)

    def apply_run(self, samples: DataFrame, run_date: date) -> None:
        """Upsert a run's samples. Missing values are ignored, and an older run never overwrites a newer value."""
        run_samples = samples.filter(col("run_date") == run_date)
        partitions = self._table.parts_of(run_samples)
        valid_samples = keep_latest_by_key(run_samples, _KEY, "sample_id").filter(
            is_finite(col("value"))
        )
        updates = valid_samples.select(
            *_KEY, col("value").alias("new_value"), "run_date"
        )
        keep_existing = col("new_value").isNull() | (array_max("run_dates") > run_date)
        existing_runs = coalesce("run_dates", array())
        run_dates = when(col("new_value").isNull(), existing_runs).otherwise(
            array_union(existing_runs, array("run_date"))
        )
        value = when(keep_existing, col("value")).otherwise(col("new_value"))
        merged = self._table.read(partitions).join(updates, _KEY, "full")
        self._table.overwrite(
            merged.select(*_KEY, value.alias("value"), run_dates.alias("run_dates")),
            partitions,
        )

    def read(self) -> DataFrame:
        """Return each value with its source run date and the number of runs that had a value for its key."""
        return self._table.read().select(
            *_KEY,
            "value",
            array_max("run_dates").alias("run_date"),
            size("run_dates").cast("bigint").alias("runs"),
        )
