"""The telemetry job: pull logger records and maintain a deduplicated table of readings."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from ridgecast.functions.times import MINUTE
from ridgecast.operators.record_schema import (
    infer_record_schema,
    get_record_schema,
    extract_typed_records,
)
from ridgecast.operators.telemetry import (
    DEFAULT_LOOKBACK,
    parse_responses,
    plan_pulls,
    get_rejected_pulls,
    reply_records,
    repartition_responses,
)
from ridgecast.schemas import RECORD_KEY
from ridgecast.session import allow_duplicate_json_keys
from ridgecast.sources.stored_table import StoredTable, partition_by_day
from ridgecast.sources.telemetry_service import TelemetryService
from ridgecast.sources.workspace import cached

log = logging.getLogger(__name__)


def run_telemetry(
    loggers: DataFrame,
    end_time: datetime,
    service: TelemetryService,
    output_folder: str,
    look_back_minutes: int = DEFAULT_LOOKBACK // MINUTE,
) -> DataFrame:
    """Pull and return each logger's records for the lookback window ending at ``end_time``."""
    return download(
        plan_pulls(loggers, end_time, look_back_minutes * MINUTE),
        service,
        output_folder,
    )


def run_full_telemetry(
    loggers: DataFrame,
    end_time: datetime,
    service: TelemetryService,
    output_folder: str,
    record_schema: StructType | str | None = None,
    look_back_minutes: int = DEFAULT_LOOKBACK // MINUTE,
) -> DataFrame:
    """Like ``run_telemetry``, but return the service's own record fields as columns; see ``download_full``."""
    pulls = plan_pulls(loggers, end_time, look_back_minutes * MINUTE)
    return download_full(pulls, service, output_folder, record_schema)


def download(
    pulls: DataFrame, service: TelemetryService, output_folder: str
) -> DataFrame:
    """Run the pulls, append to the ``replies``, ``records`` and ``rejected`` tables, and return the new records.

    Raw responses are persisted before parsing, so no request is repeated and no record field is lost.
    A rejected pull for one logger does not affect the others.
    """
    table = StoredTable(
        pulls.sparkSession, f"{output_folder}/records", partition_by_day("record_time")
    )
    return _download(pulls, service, output_folder, table, reply_records)


def download_full(
    pulls: DataFrame,
    service: TelemetryService,
    output_folder: str,
    record_schema: StructType | str | None = None,
) -> DataFrame:
    """Like ``download``, but write to ``full_records``, which has a typed column for each ``record_schema`` field.

    If no schema is given, it is inferred from all fields present. Columns from earlier runs are retained, and
    specifying a different type for one of them raises ``ValueError``.
    """
    table = StoredTable(
        pulls.sparkSession,
        f"{output_folder}/full_records",
        partition_by_day("end_time"),
    )
    merged_schema = (
        get_record_schema(table.read().schema) if table.version else StructType()
    )
    for field in (
        StructType.fromDDL(record_schema)
        if isinstance(record_schema, str)
        else record_schema or ()
    ):
        if field.name not in merged_schema.names:
            merged_schema.add(field)
        elif (
            existing_field := merged_schema[field.name].simpleString()
        ) != field.simpleString():
            raise ValueError(f"{table.path} already has the member {existing_field}")

    def extract_records(parsed: DataFrame) -> DataFrame:
        return extract_typed_records(
            parsed,
            (
                infer_record_schema(parsed, merged_schema)
                if record_schema is None
                else merged_schema
            ),
        )

    return _download(pulls, service, output_folder, table, extract_records)


def _download(
    pulls: DataFrame,
    service: TelemetryService,
    folder: str,
    table: StoredTable,
    extract_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = pulls.sparkSession
    allow_duplicate_json_keys(spark)
    responses_table, rejected_table = (
        StoredTable(spark, f"{folder}/{name}", partition_by_day("end_time"))
        for name in ("replies", "rejected")
    )
    # Parsed responses are about nine times the size of the raw bodies, so re-parse for each table instead of caching.
    parsed = parse_responses(
        repartition_responses(responses_table.append(service.pull(pulls)).rows)
    )
    new_records = table.append(extract_records(parsed), rebalance=False).rows
    num_rejected = rejected_table.append(get_rejected_pulls(parsed)).rows.count()
    if num_rejected:
        log.warning(
            "%d pulls brought no records; see %s", num_rejected, rejected_table.path
        )
    if new_records.isEmpty():
        log.warning("the telemetry run brought no data")
    return new_records


class TelemetryReadings:
    """Readings deduplicated by logger, sensor and timestamp, preferring the latest version with a non-null value."""

    def __init__(self, spark: SparkSession, path: str):
        self._readings = StoredTable(
            spark, f"{path}/readings", partition_by_day("record_time")
        )
        self._set_aside = StoredTable(spark, f"{path}/set_aside")

    def upsert(self, records: DataFrame) -> None:
        """Upsert records from any pulls. The operation is idempotent and order-independent."""
        has_key = col("sensor").isNotNull() & col("record_time").isNotNull()
        with cached(records):
            self._set_aside.append(records.filter(~has_key))
            versions = records.filter(has_key).withColumn(
                "first_request_id", col("request_id")
            )
            self._readings.merge(versions, _deduplicate_readings)

    def read(self) -> DataFrame:
        return self._readings.read().select(
            *RECORD_KEY, "value", "request_id", "first_request_id"
        )

    def set_aside(self) -> DataFrame:
        """Return the records quarantined because their sensor or timestamp is null."""
        return self._set_aside.read().distinct()


def _deduplicate_readings(versions: DataFrame) -> DataFrame:
    priority = struct(
        col("value").isNotNull().alias("has_value"), "request_id", "position", "value"
    )
    return (
        versions.groupBy(RECORD_KEY)
        .agg(
            F.max(priority).alias("best"),
            F.min("first_request_id").alias("first_request_id"),
        )
        .select(
            *RECORD_KEY,
            "best.value",
            "best.request_id",
            "best.position",
            "first_request_id",
        )
    )
