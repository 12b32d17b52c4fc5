"""Deduplicate, filter and pivot stored point samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, to_date, when

from ridgecast.functions.numbers import is_finite
from ridgecast.operators.keyed import keep_latest_by_key
from ridgecast.schemas import REQUEST_KEY

STEP_KEY = ["run_date", "station", "valid_time"]


def deduplicate_samples(raw_samples: DataFrame) -> DataFrame:
    """Return the latest stored sample for each request, even if its value is null."""
    return keep_latest_by_key(raw_samples, REQUEST_KEY, "sample_id")


def current_samples(raw_samples: DataFrame, *layers: str) -> DataFrame:
    """Return the latest sample for each request in ``layers`` (default: all), dropping it if null or non-finite."""
    layer_samples = (
        raw_samples.filter(col("layer").isin(*layers)) if layers else raw_samples
    )
    return (
        deduplicate_samples(layer_samples)
        .filter(is_finite(col("value")))
        .select(*REQUEST_KEY, "value")
    )


def pivot_layers(raw_samples: DataFrame, **layers: str) -> DataFrame:
    """Pivot the latest values to one row per run, station and time. ``layers`` maps column names to layers."""
    values = (
        F.max(when(col("layer") == layers[name], col("value"))).alias(name)
        for name in layers
    )
    return current_samples(raw_samples, *layers.values()).groupBy(STEP_KEY).agg(*values)


def lead_day() -> Column:
    """Return the lead time in days from a sample's run date to its valid date."""
    return datediff(to_date("valid_time"), "run_date")


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates, oldest first. There is at most one per day, regardless of input size."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())
