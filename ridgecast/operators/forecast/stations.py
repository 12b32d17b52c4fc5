"""Validate the manually maintained list of forecast stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from ridgecast.functions.numbers import nan_to_null
from ridgecast.operators.keyed import keep_latest_by_key

# Half-width, in degrees, of the bounding box used to query the map service for a station.
BOX_HALF_WIDTH = 0.25
BOX_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]


def validate_stations(
    raw_stations: DataFrame, half_width: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Deduplicate stations by name, keeping the last line, and add each station's request bounding box.

    Stations with invalid coordinates are kept, with ``usable`` set to false and a null bounding box.
    """
    stations = keep_latest_by_key(
        raw_stations.filter(_has_name()), ["name"], "line_no"
    ).select(
        col("name").alias("station"),
        *(nan_to_null(col(axis)).alias(axis) for axis in "xy"),
        *(nullif(label, lit("")).alias(label) for label in ("wind_in", "wind_out")),
        _has_valid_coordinates().alias("usable"),
    )
    offsets = {"min": -half_width, "max": half_width}
    return stations.withColumns(
        {
            f"{edge}_{axis}": when(col("usable"), col(axis) + offsets[edge])
            for edge in offsets
            for axis in "xy"
        }
    )


def with_rejection_reason(raw_stations: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each line: no_name, superseded, bad_coordinates, or null if accepted."""
    last_lines = raw_stations.groupBy("name").agg(F.max("line_no").alias("line_no"))
    reason = (
        when(~_has_name(), "no_name")
        .when(col("counts").isNull(), "superseded")
        .when(~_has_valid_coordinates(), "bad_coordinates")
    )
    flagged = raw_stations.join(
        last_lines.select("line_no", lit(True).alias("counts")), "line_no", "left"
    )
    return flagged.select(*raw_stations.columns, reason.alias("reason"))


def _has_name() -> Column:
    return coalesce(col("name") != "", lit(False))


def _has_valid_coordinates() -> Column:
    return coalesce(col("x").between(-180, 180) & col("y").between(-90, 90), lit(False))
