"""Pivot daily statistics into the two station report layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    format_string,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from ridgecast.catalogue import Catalogue
from ridgecast.operators.forecast.daily import DailyRules


def by_measure(
    daily: DataFrame, catalogue: Catalogue, label_style: str, rules: DailyRules
) -> DataFrame:
    """Pivot to one report row per measure, with dates as headers."""
    dates = sequence("run_date", date_add("run_date", rules.horizon_days - 1)).cast(
        "array<string>"
    )
    pivoted = _pivot(daily, col("position"), datediff("day", "run_date"), rules)
    label = get(_measure_labels(catalogue, label_style), col("position") - 1)
    return pivoted.withColumns({"label": label, "headers": dates})


def by_day(
    daily: DataFrame, catalogue: Catalogue, label_style: str, rules: DailyRules
) -> DataFrame:
    """Pivot to one report row per day, with measures as headers."""
    pivoted = _pivot(daily, datediff("day", "run_date") + 1, col("position"), rules)
    label = date_add("run_date", col("position") - 1).cast("string")
    return pivoted.withColumns(
        {"label": label, "headers": _measure_labels(catalogue, label_style)}
    )


def _measure_labels(catalogue: Catalogue, style: str) -> Column:
    return lit([measure.label(style) for measure in catalogue.measures]).cast(
        "array<string>"
    )


def _pivot(
    daily: DataFrame, row_index: Column, column_index: Column, rules: DailyRules
) -> DataFrame:
    """Collect each report row's cells as strings. ``daily`` has a row for every cell, so sorting aligns them."""
    formatted_number = format_string(f"%.{max(rules.digits, 1)}f", "value_num")
    text = when(col("value_num").isNotNull(), formatted_number).otherwise(
        col("value_text")
    )
    entry = struct(column_index.alias("column"), text.alias("text"))
    entries = daily.select(
        "run_date", "station", row_index.alias("position"), entry.alias("entry")
    )
    grouped = entries.groupBy("run_date", "station", "position")
    return grouped.agg(sort_array(collect_list("entry"))["text"].alias("cells"))
