"""Parse the map service's point query responses and compute fetch metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    is_valid_utf8,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
)

from ridgecast.functions.numbers import DECIMAL_NUMBER, finite_or_null
from ridgecast.operators.keyed import keep_latest_by_key, spread
from ridgecast.schemas import REQUEST_KEY, SERIES_KEY

# Match a line like "value_0 = '-12.5'" and the number after its equals sign. Only LF is a line terminator.
_VALUE_LINE_PATTERN = r"(?dm)^[ \t]*+value_0[ \t]*+=[ \t]*+(.*+)"
_QUOTED_NUMBER_PATTERN = rf"""\A(['"]?)({DECIMAL_NUMBER})\1[ \t]*+\r?\z"""


def is_http_ok() -> Column:
    """Return true for status 200, and false for any other status or an attempt with no response."""
    return col("status").eqNullSafe(200)


def is_successful() -> Column:
    """Return true for an attempt that needs no retry: status 200 with a valid UTF-8 body."""
    return is_http_ok() & coalesce(
        is_valid_utf8(col("body").cast("string")), lit(False)
    )


def extract_values(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``value`` and an ``outcome`` code that explains any missing value.

    Missing values stay null because zero is a plausible temperature.
    """
    lines = when(
        is_successful(),
        regexp_extract_all(col("body").cast("string"), lit(_VALUE_LINE_PATTERN), 1),
    )
    parsed_value = regexp_extract(get("lines", 0), _QUOTED_NUMBER_PATTERN, 2).try_cast(
        "double"
    )
    outcome = (
        when(~is_http_ok() | col("body").isNull(), "failed")
        .when(col("lines").isNull(), "undecodable")
        .when(size("lines") == 0, "absent")
        .when(size("lines") > 1, "ambiguous")
        .when(col("value").isNull(), "bad_number")
        .otherwise("ok")
    )
    return (
        responses.withColumn("lines", lines)
        .withColumn("value", when(size("lines") == 1, parsed_value))
        .withColumn("value", finite_or_null(col("value")))
        .select(*responses.columns, outcome.alias("outcome"), "value")
    )


def finalize_requests(
    responses: DataFrame, fallback_value: float | None = None
) -> DataFrame:
    """Return one row per request of a completed fetch, using its highest-numbered attempt.

    One failed request nulls all values for that run, station and layer, so partial days are never reported.
    A successful response without a valid number gets ``fallback_value`` and does not invalidate the series.
    Every station has the same planned requests, so one shuffle by station is balanced and later steps reuse it.
    """
    attempts = extract_values(responses).select(
        *REQUEST_KEY,
        col("attempt").alias("attempts"),
        "status",
        is_successful().alias("ok"),
        "value",
    )
    return (
        keep_latest_by_key(spread(attempts, "station"), REQUEST_KEY, "attempts")
        .withColumn("series_ok", bool_and("ok").over(Window.partitionBy(SERIES_KEY)))
        .withColumn(
            "value", when(col("series_ok"), coalesce("value", lit(fallback_value)))
        )
        .select(*REQUEST_KEY, "attempts", "status", "ok", "series_ok", "value")
    )


def audit_fetches(responses: DataFrame) -> DataFrame:
    """Summarise attempts, failures, duration and send times per run, station and layer, without reading bodies."""
    per_request = responses.groupBy(REQUEST_KEY).agg(
        count("*").alias("attempts"),
        count_if(is_http_ok()).alias("ok"),
        count_if(col("status").isNull()).alias("no_reply"),
        F.sum("seconds").alias("seconds"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    return per_request.groupBy(SERIES_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("ok").alias("ok"),
        F.sum(col("attempts") - col("ok")).alias("failed"),
        F.sum("no_reply").alias("no_reply"),
        count("*").alias("requests"),
        count_if(col("ok") == 0).alias("unanswered"),
        F.sum("seconds").alias("seconds"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
    )


def latency_quantiles(responses: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per run and layer, and per run (null layer).

    Mergeable sketches keep the rank error near ``1 / accuracy`` without sorting each group.
    """
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    latency_stats = responses.groupingSets(
        [["run_date", "layer"], ["run_date"]], "run_date", "layer"
    ).agg(
        count("*").alias("attempts"),
        percentile_approx("seconds", list(percentiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return latency_stats.select("run_date", "layer", "attempts", *quantiles)
