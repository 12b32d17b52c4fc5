"""Aggregate point samples into daily statistics using each layer's aggregation rule.

All rules except ``raw_mode`` share one aggregation. Each station's statistics are then collected into a
measure-by-day grid and padded with null cells, which is cheaper than joining to a calendar table. The grid
size is bounded by the catalogue and the forecast horizon.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    bround,
    col,
    collect_list,
    concat,
    concat_ws,
    convert_timezone,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    rank,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from ridgecast.catalogue import RULE_STATS, Catalogue
from ridgecast.functions.numbers import (
    finite_or_null,
    combine_sum_parts,
    round_half_even,
    split_sum_parts,
)
from ridgecast.functions.times import time_of_day
from ridgecast.functions.wind import (
    WIND_CLASSES,
    wind_axis_label,
    is_inflow,
    wind_class,
)
from ridgecast.operators.forecast.samples import deduplicate_samples
from ridgecast.schemas import SERIES_KEY

DAILY_COLUMNS = [
    "run_date",
    "station",
    "layer",
    "stat",
    "day",
    "value_num",
    "value_text",
]
_DAY_KEY = [*SERIES_KEY, "day"]
_WIND_LABELS = ["wind_in", "wind_out"]


@dataclass(frozen=True)
class DailyRules:
    """Configuration for aggregating samples by day.

    ``snapshot_clock`` is the time on the following day at which to read a layer covering the preceding 24 hours.
    ``utc_offset`` is added to every timestamp first, so day boundaries and ``snapshot_clock`` are in local time.
    ``time_zone``, such as 'America/Vancouver', is an alternative to ``utc_offset`` that handles daylight saving.
    ``snow_divisors`` are the densities, in kg/m^3, that convert snowfall to the 5% and 10% depths in metres.
    ``digits`` is the number of decimal places to keep, using half-even rounding.
    """

    horizon_days: int = 16
    snapshot_clock: timedelta = timedelta(0)
    utc_offset: timedelta = timedelta(0)
    time_zone: str | None = None
    snow_divisors: tuple[float, float] = (50, 100)
    digits: int = 0

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError("the horizon must hold at least one day")
        if not timedelta(0) <= self.snapshot_clock < timedelta(days=1):
            raise ValueError("the snapshot clock must be a time of day")
        if self.utc_offset and self.time_zone:
            raise ValueError("give either an offset or a time zone")

    def local_time(self, utc_time: Column) -> Column:
        if self.time_zone:
            return convert_timezone(lit("UTC"), lit(self.time_zone), utc_time)
        return utc_time + lit(self.utc_offset) if self.utc_offset else utc_time


def report_day(catalogue: Catalogue, rules: DailyRules) -> Column:
    """Return the report date for a row's layer and valid time, or null if the row is not used in the report."""
    local_time = rules.local_time(col("valid_time"))
    local_date = to_date(local_time)
    lead_days = datediff(local_date, "run_date")
    is_full_day = catalogue.ruled_by(
        *(rule for rule in RULE_STATS if rule != "snapshot")
    )
    is_snapshot = catalogue.ruled_by("snapshot") & (
        time_of_day(local_time) == lit(rules.snapshot_clock)
    )
    return when(
        is_full_day & lead_days.between(0, rules.horizon_days - 1), local_date
    ).when(
        is_snapshot & lead_days.between(1, rules.horizon_days), date_sub(local_date, 1)
    )


def get_reportable_samples(
    raw_samples: DataFrame, catalogue: Catalogue, rules: DailyRules = DailyRules()
) -> DataFrame:
    """Return the latest stored sample for each request that can contribute to the report.

    All other rows have their layer and valid time set to null. They are deduplicated before the shuffle to one
    placeholder row per run and station, so the station still gets a report.
    """
    masked_columns = {
        name: when(col("counts"), col(name)) for name in ("layer", "valid_time")
    }
    flagged = raw_samples.withColumn("counts", report_day(catalogue, rules).isNotNull())
    return deduplicate_samples(flagged.withColumns(masked_columns).drop("counts"))


def daily_forecast(
    raw_samples: DataFrame,
    catalogue: Catalogue,
    stations: DataFrame,
    rules: DailyRules = DailyRules(),
) -> DataFrame:
    """Deduplicate stored samples by request and aggregate them with ``compute_daily_values``.

    After deduplication, a run's stations have similar row counts, so one shuffle serves both the daily
    aggregation and the per-station grids.
    """
    samples = get_reportable_samples(raw_samples, catalogue, rules).repartition(
        "run_date", "station"
    )
    return compute_daily_values(samples, catalogue, stations, rules)


def compute_daily_values(
    samples: DataFrame,
    catalogue: Catalogue,
    stations: DataFrame,
    rules: DailyRules = DailyRules(),
) -> DataFrame:
    """Return one row per measure and horizon day for each run and station in ``samples``, including null values.

    ``samples`` must have one row per request, and ``stations`` provides the wind labels. Numeric results are in
    ``value_num`` and modes in ``value_text``. ``position`` is the measure's 1-based index in the report.
    """
    days = rules.horizon_days
    measures = catalogue.measures
    slot = (col("position") - 1) * days + datediff("day", "run_date")
    cell = when(
        col("position").isNotNull(),
        struct(slot.alias("slot"), "value_num", "value_text"),
    )
    daily_stats = _compute_daily_stats(samples, catalogue, stations, rules)
    grids = daily_stats.groupBy("run_date", "station").agg(
        collect_list(cell).alias("cells")
    )

    # Use slice to handle an empty catalogue, since sequence cannot produce an empty array.
    slots = F.slice(
        sequence(lit(0), lit(len(measures) * days)), 1, len(measures) * days
    )
    empty_cells = transform(
        array_except(slots, "cells.slot"),
        lambda empty_slot: struct(empty_slot.alias("slot"), *_value_columns()),
    )
    cells = grids.select("run_date", "station", inline(concat("cells", empty_cells)))
    indexed_cells = cells.withColumns(
        {
            "position": (col("slot") / days).cast("int") + 1,
            "day": date_add("run_date", col("slot") % days),
        }
    )
    return _with_measure_names(indexed_cells, catalogue).select(
        *DAILY_COLUMNS, "position"
    )


def compute_non_null_daily_values(
    raw_samples: DataFrame,
    catalogue: Catalogue,
    stations: DataFrame | None = None,
    rules: DailyRules = DailyRules(),
) -> DataFrame:
    """Return only the ``daily_forecast`` rows with a value. Wind labels are unknown without ``stations``."""
    reportable = raw_samples.filter(
        col("layer").isin(catalogue.names) & report_day(catalogue, rules).isNotNull()
    )
    daily_stats = _compute_daily_stats(
        deduplicate_samples(reportable), catalogue, stations, rules
    ).filter(col("position").isNotNull())
    return _with_measure_names(daily_stats, catalogue).select(DAILY_COLUMNS)


def _with_measure_names(df: DataFrame, catalogue: Catalogue) -> DataFrame:
    measures = catalogue.measures
    names = {
        "layer": [measure.layer.name for measure in measures],
        "stat": [measure.stat for measure in measures],
    }
    return df.withColumns(
        {
            name: get(lit(values).cast("array<string>"), col("position") - 1)
            for name, values in names.items()
        }
    )


def _compute_daily_stats(
    samples: DataFrame,
    catalogue: Catalogue,
    stations: DataFrame | None,
    rules: DailyRules,
) -> DataFrame:
    """Compute the daily statistics, plus a row with a null position for each day or layer that has none."""
    dated_samples = samples.withColumns(
        {"day": report_day(catalogue, rules), "value": finite_or_null(col("value"))}
    )
    aggregates = _aggregate_by_day(dated_samples, catalogue)
    if stations is None:
        labelled = aggregates.withColumns(dict.fromkeys(_WIND_LABELS, lit(None)))
    else:
        labelled = aggregates.join(
            stations.select("station", *_WIND_LABELS), "station", "left"
        )
    daily_stats = _apply_rules(labelled, catalogue, rules)
    if catalogue.having("raw_mode").layers:
        daily_stats = daily_stats.unionByName(
            _compute_raw_modes(dated_samples, catalogue)
        )
    return daily_stats


def _aggregate_by_day(dated_samples: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute the fixed-size daily aggregates needed by every rule except ``raw_mode``."""
    value = col("value")
    prepared = dated_samples.withColumns(
        {
            "amount": when(catalogue.ruled_by("mean", "total", "snow_depth"), value),
            "inflow": when(catalogue.ruled_by("wind_direction"), is_inflow(value)),
            "strength": when(catalogue.ruled_by("wind_class"), wind_class(value)),
        }
    )
    return prepared.groupBy(_DAY_KEY).agg(
        F.count(value).alias("samples"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        *(
            F.sum(part).alias(name)
            for name, part in split_sum_parts(col("amount")).items()
        ),
        count_if("inflow").alias("inflows"),
        *(
            count_if(col("strength") == name).alias(f"class_{name}")
            for name in WIND_CLASSES
        ),
    )


def _apply_rules(
    aggregates: DataFrame, catalogue: Catalogue, rules: DailyRules
) -> DataFrame:
    """Apply each layer's rule to its daily aggregates, producing one row per measure."""

    def round_stat(name: str) -> list[Column]:
        return _value_columns(number=round_half_even(col(name), rules.digits))

    def divide_total(divisor: Column) -> list[Column]:
        def divide_and_round(total: Column) -> Column:
            return bround(total / divisor, rules.digits)

        return _value_columns(
            number=combine_sum_parts(
                map(col, ("small", "large", "oversize")), divide_and_round
            )
        )

    stats_by_rule = {
        "min_max": [round_stat("lowest"), round_stat("highest")],
        "snapshot": [round_stat("highest")],
        "mean": [divide_total(col("samples"))],
        "total": [divide_total(lit(1))],
        "snow_depth": [
            divide_total(lit(divisor).cast("decimal(9,3)"))
            for divisor in rules.snow_divisors
        ],
        "wind_direction": [_value_columns(text=_prevailing_label())],
        "wind_class": [_value_columns(text=_prevailing_class())],
    }
    cells = when(col("day").isNull() | (col("samples") == 0), lit(None))
    for rule, stats in stats_by_rule.items():
        if catalogue.having(rule).layers:
            cells = cells.when(
                catalogue.ruled_by(rule), array(*(struct(*stat) for stat in stats))
            )
    typed_cells = cells.cast("array<struct<value_num double, value_text string>>")
    return aggregates.select(
        *_DAY_KEY, posexplode_outer(typed_cells).alias("stat_no", "cell")
    ).select(
        "run_date",
        "station",
        "day",
        (_first_position(catalogue) + col("stat_no")).alias("position"),
        "cell.*",
    )


def _value_columns(
    number: Column | None = None, text: Column | None = None
) -> list[Column]:
    return [
        lit(number).cast("double").alias("value_num"),
        lit(text).cast("string").alias("value_text"),
    ]


def _first_position(catalogue: Catalogue) -> Column:
    layers = lit([measure.layer.name for measure in catalogue.measures]).cast(
        "array<string>"
    )
    return array_position(layers, col("layer")).cast("int")


def _prevailing_label() -> Column:
    """Return the most frequent wind direction label. The two comparisons differ only on a tie, giving both labels."""
    inflow_margin = 2 * col("inflows") - col("samples")
    labels = array_distinct(
        array(wind_axis_label(inflow_margin >= 0), wind_axis_label(inflow_margin > 0))
    )
    return array_join(sort_array(labels), ",")


def _prevailing_class() -> Column:
    counts = {name: col(f"class_{name}") for name in sorted(WIND_CLASSES)}
    max_count = greatest(*counts.values())
    return concat_ws(
        ",", *(when(count == max_count, name) for name, count in counts.items())
    )


def _compute_raw_modes(dated_samples: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute the daily mode of the unrounded values, listing all ties in ascending order."""
    mode_samples = dated_samples.filter(catalogue.ruled_by("raw_mode")).dropna(
        subset=["day", "value"]
    )
    value_counts = mode_samples.groupBy(*_DAY_KEY, "value").count()
    ranked = value_counts.withColumn(
        "rank", rank().over(Window.partitionBy(_DAY_KEY).orderBy(desc("count")))
    )
    modes = (
        ranked.filter("rank = 1")
        .groupBy(_DAY_KEY)
        .agg(sort_array(collect_list("value")).alias("modes"))
    )
    text = array_join(col("modes").cast("array<string>"), ",")
    position = _first_position(catalogue).alias("position")
    return modes.select(
        "run_date", "station", "day", position, *_value_columns(text=text)
    )
