"""Wind classes and directions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, get, lit, pmod, when

# Calm, light, moderate, strong and extreme, with inclusive upper speed limits for all but the last class.
WIND_CLASSES = ("C", "L", "M", "S", "X")
CLASS_LIMITS_MS = (1.0, 7.0, 11.0, 17.0)
CLASS_LIMITS_KMH = (3.6, 25.2, 39.6, 61.2)

COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
NO_LABEL = "~"


def wind_class(speed: Column, limits: Sequence[float] = CLASS_LIMITS_MS) -> Column:
    """Classify a wind speed; return null if it is null or NaN."""
    upper_bounds = zip(WIND_CLASSES, [*limits, float("inf")], strict=True)
    return coalesce(
        *(when(speed <= upper_bound, name) for name, upper_bound in upper_bounds)
    )


def is_inflow(direction: Column) -> Column:
    """Return whether a bearing is in the ``wind_in`` half of the compass, from 315 degrees up to 135 degrees."""
    return F.abs(((direction + 45) / 180) % 2) < 1


def wind_axis_label(inflow: Column) -> Column:
    """Return the row's ``wind_in`` or ``wind_out`` label, or a placeholder if that label is null."""
    wind_in, wind_out = (
        coalesce(name, lit(NO_LABEL)) for name in ("wind_in", "wind_out")
    )
    return when(inflow, wind_in).when(~inflow, wind_out)


def compass_sector(direction: Column) -> Column:
    """Map a bearing to the nearest of eight compass points; each sector includes its starting boundary."""
    index = floor((pmod(direction, 360) + 22.5) / 45) % len(COMPASS_POINTS)
    return get(lit(COMPASS_POINTS), index.cast("int"))
