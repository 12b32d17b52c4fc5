"""Spark session configuration tuned for the jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SPARK_CONF = {
    _ALLOW_DUPLICATE_KEYS_CONF: True,
    "spark.ui.enabled": False,
    "spark.sql.adaptive.enabled": True,
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Weather series compress 30x or more in Parquet, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Fetch batches and streaming micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": 2_000,
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def create_session_builder(app_name: str = "ridgecast") -> SparkSession.Builder:
    """A builder with the settings above. The master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate JSON key instead of rejecting the whole document.

    ``create_session_builder`` already enables this. Entry points that read telemetry call it to cover other sessions.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started inside the context keep the overrides."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
