"""Completeness checks, consistency checks and snowfall analysis for stored forecast runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from ridgecast.functions.numbers import exact_difference, is_finite
from ridgecast.functions.times import DAY
from ridgecast.functions.wind import wind_axis_label, is_inflow, wind_class
from ridgecast.operators.forecast.daily import DailyRules
from ridgecast.operators.forecast.requests import filter_to_time_axis, step_timestamp
from ridgecast.operators.forecast.samples import (
    STEP_KEY,
    current_samples,
    deduplicate_samples,
    pivot_layers,
)
from ridgecast.operators.keyed import top_n_per_key
from ridgecast.operators.timeline import TrailingWindow, with_preceding_max
from ridgecast.schemas import SERIES_KEY

_STATION_RUN_KEY = ["run_date", "station"]
# Time steps per bitmask. 62 bits allow adding 1 without overflowing a signed long.
_BITS_PER_WORD = 62


def sample_completeness(
    samples: DataFrame, series: DataFrame, time_axes: DataFrame
) -> DataFrame:
    """Count the filled, blank and missing time steps of each planned series and find its first gap.

    Samples are mapped to steps arithmetically and tracked in bitmasks, to avoid exploding the plan to one row per step.
    """
    step_bit = expr(f"shiftleft(1L, int(step % {_BITS_PER_WORD}))")
    bitmasks_df = (
        filter_to_time_axis(deduplicate_samples(samples), time_axes)
        .groupBy(
            *SERIES_KEY,
            (col("step") - col("step") % _BITS_PER_WORD).alias("first_step"),
        )
        .agg(
            count("*").alias("stored"),
            bit_or(when(is_finite(col("value")), step_bit)).alias("bits"),
        )
    )
    # Adding one flips the lowest clear bit and all set bits below it.
    gap_step = (
        col("first_step") + bit_count(col("bits").bitwiseXOR(col("bits") + 1)) - 1
    )
    has_gap = gap_step < least(col("first_step") + _BITS_PER_WORD, "steps")
    return (
        series.withColumn(
            "first_step",
            explode(sequence(lit(0), col("steps") - 1, lit(_BITS_PER_WORD))),
        )
        .join(bitmasks_df, [*SERIES_KEY, "first_step"], "left")
        .fillna(0, ["stored", "bits"])
        .groupBy(SERIES_KEY)
        .agg(
            F.max("steps").alias("expected"),
            F.sum(bit_count("bits")).alias("filled"),
            F.sum(col("stored") - bit_count("bits")).alias("blank"),
            (F.max("steps") - F.sum("stored")).alias("missing"),
            F.min(when(has_gap, step_timestamp(gap_step))).alias("first_hole"),
        )
    )


def compare_consecutive_runs(daily_stats: DataFrame) -> DataFrame:
    """Compare each daily statistic with its value in the most recent earlier run that included it.

    Window partitions are bounded by the number of runs whose forecast horizon covers a given day.
    """
    run_window = Window.partitionBy("station", "layer", "stat", "day").orderBy(
        "run_date"
    )
    lag_cols = {
        "previous_run": lag("run_date").over(run_window),
        "previous_value": lag("value_num").over(run_window),
    }
    return (
        daily_stats.withColumns(lag_cols)
        .filter(col("previous_run").isNotNull())
        .withColumn("change", col("value_num") - col("previous_value"))
    )


def deaccumulate(samples: DataFrame, layer: str) -> DataFrame:
    """Convert a layer of cumulative totals to daily amounts.

    After a decrease, the total contributes nothing until it exceeds its previous maximum. Each daily amount is
    therefore the increase in the running maximum.
    """
    steps_df = with_preceding_max(
        current_samples(samples, layer), _STATION_RUN_KEY, "valid_time", "value"
    )
    return (
        steps_df.filter(col("earlier_max").isNotNull())
        .groupBy(*_STATION_RUN_KEY, to_date("valid_time").alias("day"))
        .agg(
            exact_difference(
                F.max(greatest("value", "earlier_max")), F.min("earlier_max")
            ).alias("amount"),
            count("*").alias("steps"),
            count_if(col("value") < col("earlier_max")).alias("dips"),
        )
    )


def snow_by_wind(
    samples: DataFrame,
    stations: DataFrame,
    snow_layer: str,
    direction_layer: str,
    speed_layer: str,
) -> DataFrame:
    """Aggregate snowfall by run, station, wind sector and wind class."""
    steps_df = pivot_layers(
        samples, snow=snow_layer, direction=direction_layer, speed=speed_layer
    ).dropna()
    # Pre-aggregate to at most ten rows per station and run before joining the labels.
    wind_totals_df = steps_df.groupBy(
        *_STATION_RUN_KEY,
        is_inflow(col("direction")).alias("inflow"),
        wind_class(col("speed")).alias("wind_class"),
    ).agg(
        count("*").alias("steps"),
        count_if(col("snow") > 0).alias("snowy_steps"),
        F.sum("snow").alias("snow"),
    )
    return (
        wind_totals_df.join(stations, "station", "left")
        .groupBy(
            *_STATION_RUN_KEY,
            wind_axis_label(col("inflow")).alias("sector"),
            "wind_class",
        )
        .agg(*(F.sum(name).alias(name) for name in ("steps", "snowy_steps", "snow")))
    )


def snowfall_ranking(
    samples: DataFrame,
    layer: str,
    top_n: int = 10,
    period: timedelta = DAY,
    rules: DailyRules = DailyRules(),
) -> DataFrame:
    """Return each run's ``top_n`` stations by peak snowfall over a rolling ``period``, with that period's end time."""
    window = TrailingWindow(_STATION_RUN_KEY, "valid_time", period)
    totals_df = window.apply(
        current_samples(samples, layer), snow=window.exact_sum("value", period)
    )
    peaks_df = top_n_per_key(
        totals_df.filter(col("snow") > 0),
        _STATION_RUN_KEY,
        [desc("snow"), "valid_time"],
        1,
    )
    light_divisor, heavy_divisor = rules.snow_divisors
    return top_n_per_key(
        peaks_df, ["run_date"], [desc("snow"), "station"], top_n
    ).select(
        "run_date",
        "place",
        "station",
        col("snow").alias("peak_snow"),
        col("valid_time").alias("peak_end"),
        (col("snow") / light_divisor).alias("depth_5"),
        (col("snow") / heavy_divisor).alias("depth_10"),
    )


def find_ordering_violations(
    samples: DataFrame, ordered_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the time steps at which a ``(low, high)`` layer pair violates ``low <= high``."""
    layers = sorted({layer for pair in ordered_pairs for layer in pair})
    layer_to_column = {layer: f"value_{index}" for index, layer in enumerate(layers)}
    comparisons = [
        struct(
            lit(low).alias("low_layer"),
            lit(high).alias("high_layer"),
            col(layer_to_column[low]).alias("low_value"),
            col(layer_to_column[high]).alias("high_value"),
        )
        for low, high in ordered_pairs
    ]
    return (
        pivot_layers(
            samples, **{column: layer for layer, column in layer_to_column.items()}
        )
        .select(*STEP_KEY, inline(array(*comparisons)))
        .filter(col("low_value") > col("high_value"))
    )
