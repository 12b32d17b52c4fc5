"""Parse the telemetry service's JSON responses into records and plan which pulls to request."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    map_values,
    octet_length,
    posexplode,
    sequence,
    size,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from ridgecast.functions.numbers import nan_to_null
from ridgecast.functions.text import (
    json_number,
    json_string,
    json_type,
    parse_strict_json,
    query_string,
)
from ridgecast.functions.times import (
    MINUTE,
    floor_time,
    format_iso_timestamp,
    parse_iso_time,
    parse_offset_time,
    periods_between,
    timestamp_ntz_lit,
)
from ridgecast.operators.keyed import keep_latest_by_key, lookup, with_expensive_column
from ridgecast.operators.timeline import with_preceding_max
from ridgecast.schemas import RECORD_KEY
from ridgecast.sources.workspace import materialise

DEFAULT_LOOKBACK = 120 * MINUTE

_BODY_BYTES_PER_TASK = 8 << 20


def filter_listed_loggers(
    df: DataFrame, loggers: DataFrame, spread_by: str
) -> DataFrame:
    """Keep rows of listed loggers, taking ``agency_id`` from ``loggers``. Duplicate entries don't duplicate rows."""
    distinct_loggers = loggers.select("station_id", "agency_id").distinct()
    return lookup(df.drop("agency_id"), distinct_loggers, ["station_id"], spread_by)


def plan_pulls(
    loggers: DataFrame, end_time: datetime, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Plan one pull per listed logger, covering the ``lookback`` period before ``end_time``."""
    period = {
        "start_time": timestamp_ntz_lit(end_time - lookback),
        "end_time": timestamp_ntz_lit(end_time),
    }
    return loggers.select("station_id", "agency_id").distinct().withColumns(period)


def build_pull_path() -> Column:
    """Build a pull's path and query string, relative to the service's base URL."""
    parameters = {
        "startDate": format_iso_timestamp(col("start_time")),
        "endDate": format_iso_timestamp(col("end_time")),
        "stationIds[]": col("station_id"),
    }
    return format_string(
        "agencies/%d/records?%s", "agency_id", query_string(parameters)
    )


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Range-partition responses by time, scaling the partition count with the total body size.

    Spark would partition by compressed size, which can be a hundredth of the size of the ``parse_responses`` output.
    """
    total_bytes = responses.select(F.sum(octet_length("body"))).first()[0] or 0
    num_tasks = max(
        responses.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / _BODY_BYTES_PER_TASK),
    )
    return responses.repartitionByRange(
        num_tasks, "end_time", "station_id", "request_id"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into ``document`` and add ``records``, an array of maps that is null for rejected responses.

    Records require status 200 and a body that is an array of objects or an object of equal-length arrays.
    For bodies with duplicate keys, see ``session.allow_duplicate_json_keys``.
    """
    parsed = with_expensive_column(
        responses, "document", parse_strict_json(col("body"))
    )
    body = when(col("status") == 200, col("document"))
    with_layouts = parsed.withColumns(
        {
            "rows": body.try_cast("array<map<string,variant>>"),
            "lists": body.try_cast("map<string,array<variant>>"),
        }
    )
    first_list = coalesce(get(map_values("lists"), 0), array())
    same_length = forall(
        map_values("lists"), lambda items: array_size(items) == size(first_list)
    )
    transposed = transform(
        first_list,
        lambda _, index: transform_values("lists", lambda _, items: items[index]),
    )
    records = when(forall("rows", lambda row: row.isNotNull()), col("rows")).when(
        same_length, transposed
    )
    return with_expensive_column(with_layouts, "records", records).drop("rows", "lists")


def reply_records(parsed: DataFrame) -> DataFrame:
    """Explode responses into one row per record. Missing or mistyped fields become null; the record is kept."""
    records = parsed.select(
        "request_id", "station_id", posexplode("records").alias("index", "record")
    )
    time, sensor, value = (
        try_element_at("record", lit(name)) for name in ("time", "sensor", "value")
    )
    return records.withColumn("time_text", json_string(time)).select(
        "request_id",
        (col("index") + 1).alias("position"),
        "station_id",
        parse_iso_time(col("time_text")).alias("record_time"),
        json_string(sensor).alias("sensor"),
        json_number(value).alias("value"),
    )


def explode_record_fields(parsed: DataFrame) -> DataFrame:
    """Explode records into one row per field, with its name, JSON type and value as a string."""
    pull_key = ["agency_id", "station_id", "request_id"]
    return (
        parsed.select(*pull_key, posexplode("records").alias("index", "record"))
        .select(
            *pull_key,
            (col("index") + 1).alias("position"),
            explode("record").alias("field", "value"),
        )
        .withColumns(
            {
                "json_type": json_type(col("value")),
                "value": col("value").try_cast("string"),
            }
        )
    )


def get_rejected_pulls(parsed: DataFrame) -> DataFrame:
    """Return pulls that produced no records, with the rejection reason, body and the service's error details."""
    is_http_error = col("status") != 200
    reason = (
        when(col("status").isNull(), "no_reply")
        .when(is_http_error, "refused")
        .when(col("records").isNull(), "bad_body")
        .when(size("records") == 0, "empty")
    )

    def get_error_field(name: str) -> Column:
        return when(
            is_http_error,
            json_string(try_variant_get("document", f"$.{name}", "variant")),
        )

    return parsed.filter(reason.isNotNull()).select(
        "request_id",
        "station_id",
        "end_time",
        "status",
        reason.alias("reason"),
        *(get_error_field(name).alias(name) for name in ("error", "message", "path")),
        parse_offset_time(get_error_field("timestamp")).alias("error_time"),
        "body",
    )


def profile_fields(parsed: DataFrame) -> DataFrame:
    """Count the records, pulls and loggers in which each field and JSON type occurs.

    Aggregates by pull, then by logger, then by agency to avoid distinct counts.
    """
    group_cols = ["agency_id", "field", "json_type"]
    return (
        explode_record_fields(parsed)
        .groupBy(*group_cols, "station_id", "request_id")
        .agg(count("*").alias("records"))
        .groupBy(*group_cols, "station_id")
        .agg(F.sum("records").alias("records"), count("*").alias("pulls"))
        .groupBy(group_cols)
        .agg(
            F.sum("records").alias("records"),
            F.sum("pulls").alias("pulls"),
            count("*").alias("stations"),
        )
    )


def get_recent_records(
    records: DataFrame,
    loggers: DataFrame,
    as_of: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return the latest version of each listed logger's records in ``[as_of - lookback, as_of)``."""
    time = col("record_time")
    recent = records.filter(
        (time >= timestamp_ntz_lit(as_of - lookback))
        & (time < timestamp_ntz_lit(as_of))
    )
    return filter_listed_loggers(
        keep_latest_by_key(recent, RECORD_KEY, "record_id"), loggers, "record_id"
    ).select(
        *RECORD_KEY, "record_id", "agency_id", nan_to_null(col("value")).alias("value")
    )


def plan_backfill_pulls(
    responses: DataFrame,
    loggers: DataFrame,
    start: datetime,
    end: datetime,
    max_span: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Plan pulls of at most ``max_span`` to backfill the gaps left by successful pulls from ``start`` to ``end``.

    A gap exists wherever a pull starts after the latest end time of all preceding pulls. Zero-length sentinel pulls
    at ``start`` and ``end`` expose each logger's leading and trailing gaps, or the full period if it was never polled.
    """
    overlaps = (col("start_time") < timestamp_ntz_lit(end)) & (
        col("end_time") > timestamp_ntz_lit(start)
    )
    covered_intervals = (
        parse_responses(responses.filter((col("status") == 200) & overlaps))
        .filter(col("records").isNotNull())
        .select(
            "station_id",
            greatest("start_time", timestamp_ntz_lit(start)).alias("since"),
            least("end_time", timestamp_ntz_lit(end)).alias("until"),
        )
        .filter(col("since") < col("until"))
    )
    sentinels = loggers.select(
        "station_id",
        explode(array(timestamp_ntz_lit(start), timestamp_ntz_lit(end))).alias("since"),
    )
    intervals = (
        covered_intervals.unionByName(sentinels.withColumn("until", col("since")))
        .groupBy("station_id", "since")
        .agg(F.max("until").alias("until"))
    )
    coverage = with_preceding_max(
        materialise(intervals, "spans"),
        ["station_id"],
        "since",
        "until",
        block=10 * MINUTE,
    )
    gaps = coverage.filter(col("earlier_max") < col("since"))
    num_chunks = F.ceil(periods_between(col("earlier_max"), col("since"), max_span))
    chunk_start = col("earlier_max") + lit(max_span) * col("piece")
    return (
        filter_listed_loggers(gaps, loggers, "since")
        .withColumn("piece", explode(sequence(lit(0), num_chunks - 1)))
        .select(
            "station_id",
            chunk_start.alias("start_time"),
            least(chunk_start + lit(max_span), "since").alias("end_time"),
            "agency_id",
        )
    )


def aggregate_reporting_slots(records: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate records into one partial session per logger and ``max_gap`` slot, which can't contain a longer gap."""
    return (
        records.filter(col("record_time").isNotNull())
        .groupBy("station_id", floor_time(col("record_time"), max_gap).alias("slot"))
        .agg(
            F.min("record_time").alias("start_time"),
            F.max("record_time").alias("end_time"),
            count("*").alias("records"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each logger's sessions that overlap or are at most ``max_gap`` apart.

    The input is pre-aggregated slots and previously merged sessions, so even a busy logger has few rows per slot.
    """
    logger_window = Window.partitionBy("station_id").orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        logger_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("opens", col("start_time") > prev_max_end + lit(max_gap))
        .withColumn("spell", count_if("opens").over(logger_window))
        .groupBy("station_id", "spell")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("records").alias("records"),
        )
        .drop("spell")
    )
