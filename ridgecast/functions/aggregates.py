"""Aggregate and array helpers. The aggregates use map-side partial aggregation before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, max_by, min_by, when


def time_if_not_null(value_col: str, time_col: str = "obs_time") -> Column:
    """Return the row's timestamp if ``value_col`` is not null, otherwise null."""
    return when(col(value_col).isNotNull(), col(time_col))


def earliest_non_null(value_col: str, time_col: str = "obs_time") -> Column:
    """Return the earliest non-null value in a group."""
    return min_by(value_col, time_if_not_null(value_col, time_col))


def latest_non_null(value_col: str, time_col: str = "obs_time") -> Column:
    """Return the latest non-null value in a group."""
    return max_by(value_col, time_if_not_null(value_col, time_col))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
