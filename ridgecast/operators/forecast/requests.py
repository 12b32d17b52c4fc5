"""Plan the point requests for a forecast run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
)

from ridgecast.catalogue import Catalogue
from ridgecast.functions.text import query_string
from ridgecast.functions.times import MINUTE, format_iso_timestamp, minutes_between
from ridgecast.operators.forecast.daily import DailyRules, report_day
from ridgecast.operators.forecast.listings import cross_join_runs_and_layers
from ridgecast.operators.forecast.replies import is_successful
from ridgecast.operators.forecast.stations import BOX_COLUMNS
from ridgecast.operators.keyed import lookup, spread
from ridgecast.schemas import REQUEST_KEY, SERIES_KEY

REQUEST_COLUMNS = [*REQUEST_KEY, *BOX_COLUMNS]

# Parameters shared by all point requests: query the centre pixel of a small map around the station as plain text.
POINT_QUERY = {
    "SERVICE": "WMS",
    "VERSION": "1.3.0",
    "REQUEST": "GetFeatureInfo",
    "STYLES": "",
    "CRS": "EPSG:4326",
    "WIDTH": 100,
    "HEIGHT": 100,
    "FORMAT": "image/jpeg",
    "INFO_FORMAT": "text/plain",
    "I": 50,
    "J": 50,
    "FEATURE_COUNT": 1,
}


def plan_series(
    stations: DataFrame,
    axes: DataFrame,
    catalogue: Catalogue,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return the bounding box and time axis for each run, usable station and layer with a valid axis."""
    # Partitioning by station alone would reuse the station list's partitioning, which Spark coalesced into few tasks.
    usable_stations = spread(
        stations.filter("usable").select("station", *BOX_COLUMNS), "station", "min_x"
    )
    candidate_series = cross_join_runs_and_layers(usable_stations, catalogue, run_dates)
    return lookup(
        candidate_series, _valid_axes(axes), ["run_date", "layer"], spread_by="station"
    )


def plan_requests(series: DataFrame) -> DataFrame:
    """Explode each planned series into one request per time step, with the station's bounding box."""
    steps = series.withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
    return steps.withColumn("valid_time", step_timestamp(col("step"))).select(
        REQUEST_COLUMNS
    )


def step_timestamp(step: Column) -> Column:
    """Return the timestamp of a 0-based step on the row's time axis."""
    return col("start_time") + lit(MINUTE) * (step * col("step_minutes"))


def time_text() -> Column:
    """Format ``valid_time`` as the ISO 8601 string the service expects, e.g. 2025-01-20T03:00:00Z."""
    return concat(format_iso_timestamp(col("valid_time")), lit("Z"))


def build_point_query() -> Column:
    """Build a request's URL-encoded query string. It is long, so it is built last to avoid shuffling it."""
    # WMS 1.3.0 requires latitude-first axis order for EPSG:4326.
    bbox = concat_ws(
        ",",
        *(col(name).cast("string") for name in ("min_y", "min_x", "max_y", "max_x")),
    )
    params = {
        "LAYERS": col("layer"),
        "QUERY_LAYERS": col("layer"),
        "BBOX": bbox,
        "TIME": time_text(),
    }
    return concat(lit(urlencode(POINT_QUERY) + "&"), query_string(params))


def filter_to_time_axis(df: DataFrame, axes: DataFrame) -> DataFrame:
    """Keep rows whose ``valid_time`` is a step on their run and layer's axis, adding the step index and count."""
    offset_minutes = minutes_between(col("start_time"), col("valid_time"))
    return (
        lookup(df, _valid_axes(axes), ["run_date", "layer"], spread_by="station")
        .withColumn("step", (offset_minutes / col("step_minutes")).cast("bigint"))
        .filter(
            col("step").between(0, col("steps") - 1)
            & (step_timestamp(col("step")) == col("valid_time"))
        )
        .select(*df.columns, "step", "steps")
    )


def _valid_axes(axes: DataFrame) -> DataFrame:
    valid_axes = axes.filter(col("steps").isNotNull())
    return valid_axes.select("run_date", "layer", "start_time", "step_minutes", "steps")


def prune_requests(
    requests: DataFrame, catalogue: Catalogue, rules: DailyRules = DailyRules()
) -> DataFrame:
    """Keep only requests that can contribute to the report, adding their report ``day``."""
    return requests.withColumn("day", report_day(catalogue, rules)).filter(
        col("day").isNotNull()
    )


def find_remaining_requests(
    requests: DataFrame, responses: DataFrame, max_attempts: int
) -> DataFrame:
    """Return the pending requests: those that have neither succeeded nor reached ``max_attempts``.

    Adds ``attempts_left`` and ``series_started``, which is true if any request in the series has been attempted.
    """
    attempted = responses.groupBy(REQUEST_KEY).agg(
        count("*").alias("made"), bool_or(is_successful()).alias("done")
    )
    return (
        requests.join(attempted, REQUEST_KEY, "left")
        .withColumn(
            "series_started", count("made").over(Window.partitionBy(SERIES_KEY)) > 0
        )
        .withColumn(
            "attempts_left", (max_attempts - coalesce("made", lit(0))).cast("int")
        )
        .filter((col("attempts_left") > 0) & ~coalesce("done", lit(False)))
        .drop("made", "done")
    )
