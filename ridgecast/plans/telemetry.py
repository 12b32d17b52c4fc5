"""The telemetry job and queries over recorded pulls and telemetry records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgecast.jobs.telemetry import TelemetryReadings, download, download_full
from ridgecast.operators import telemetry
from ridgecast.operators.telemetry import DEFAULT_LOOKBACK, parse_responses
from ridgecast.plans.defaults import (
    BACKFILL_START,
    LAST_PULL,
    RECORD_SCHEMA,
    TELEMETRY_AS_OF,
)
from ridgecast.session import allow_duplicate_json_keys
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.replay import split_into_batches
from ridgecast.sources.telemetry_service import RecordedTelemetryService
from ridgecast.sources.workspace import scratch_folder


def telemetry_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded pull for the listed loggers and parse the JSON responses into records."""
    data = Dataset(spark, data_dir)
    service = RecordedTelemetryService(data["telemetry_responses"])
    return download(
        service.recorded_pulls(data["telemetry_stations"]),
        service,
        scratch_folder(spark, "telemetry"),
    )


def telemetry_full_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed loggers' records from every recorded pull, with service-specific fields as typed columns."""
    data = Dataset(spark, data_dir)
    service = RecordedTelemetryService(data["telemetry_responses"])
    pulls = service.recorded_pulls(data["telemetry_stations"])
    records = download_full(
        pulls, service, scratch_folder(spark, "telemetry"), RECORD_SCHEMA
    )
    link_cols = (col(f"link.{name}").alias(f"link_{name}") for name in ("tries", "via"))
    return records.select(
        *records.drop("end_time", "link", "unread").columns, *link_cols, "unread"
    )


def telemetry_look_back(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = TELEMETRY_AS_OF,
    look_back: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return the latest version of the listed loggers' stored records in the lookback window (default two hours)."""
    data = Dataset(spark, data_dir)
    return telemetry.get_recent_records(
        data["telemetry_records"], data["telemetry_stations"], as_of, look_back
    )


def telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pulls that produced no records, with the rejection reason and the service's error details."""
    allow_duplicate_json_keys(spark)
    return telemetry.get_rejected_pulls(
        parse_responses(Dataset(spark, data_dir)["telemetry_responses"])
    ).drop("body")


def telemetry_upsert(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Upsert overlapping pulls into a stored table and return the latest version of each reading."""
    allow_duplicate_json_keys(spark)
    data = Dataset(spark, data_dir)
    readings_table = TelemetryReadings(
        spark, scratch_folder(spark, "telemetry-readings")
    )
    for batch_df in split_into_batches(
        data["telemetry_responses"], col("request_id"), loads
    ):
        listed_responses = telemetry.filter_listed_loggers(
            batch_df, data["telemetry_stations"], "request_id"
        )
        readings_table.upsert(
            telemetry.reply_records(parse_responses(listed_responses))
        )
    return readings_table.read()


def telemetry_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = LAST_PULL,
) -> DataFrame:
    """Plan the pulls needed to backfill periods not covered by any successful pull."""
    allow_duplicate_json_keys(spark)
    data = Dataset(spark, data_dir)
    return telemetry.plan_backfill_pulls(
        data["telemetry_responses"], data["telemetry_stations"], start, end
    )


def telemetry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the undocumented record schema: its fields, their JSON types and the agencies that use them."""
    allow_duplicate_json_keys(spark)
    return telemetry.profile_fields(
        parse_responses(Dataset(spark, data_dir)["telemetry_responses"])
    )
