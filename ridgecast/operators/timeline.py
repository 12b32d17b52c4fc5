"""Time series window operators that avoid processing an entire series in a single task.

Each operator partitions a series into time blocks and processes them separately. State crosses block boundaries
either as one or two summary rows per block, or by replicating the rows near the boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    to_date,
    when,
)

from ridgecast.functions.numbers import combine_sum_parts, split_sum_parts
from ridgecast.functions.times import DAY, MICROSECOND, epoch_micros, floor_time


def with_previous_row(
    rows: DataFrame, key: Sequence[str], time_col: str, *value_cols: str
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's time and ``value_cols``, or null for a series' first row."""
    day_window = Window.partitionBy(*key, to_date(time_col)).orderBy(time_col)
    series_window = Window.partitionBy(*key).orderBy(time_col)
    prev_row = lag(struct(time_col, *value_cols))
    lagged = rows.withColumns(
        {
            "previous": prev_row.over(day_window),
            "following": lead(time_col).over(day_window),
        }
    )
    is_first_of_day = col("previous").isNull()
    first_rows = (
        lagged.filter(is_first_of_day | col("following").isNull())
        .withColumn("carried", prev_row.over(series_window))
        .filter(is_first_of_day)
        .select(*rows.columns, col("carried").alias("previous"))
    )
    return lagged.filter(~is_first_of_day).drop("following").unionByName(first_rows)


def with_preceding_max(
    rows: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    block: timedelta = DAY,
) -> DataFrame:
    """Add ``earlier_max``, the maximum value over all preceding rows of the series, or null for its first row."""
    bucketed = rows.withColumn("block", floor_time(col(time_col), block))
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy(*key).orderBy("block").rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy(*key, "block")
        .orderBy(time_col)
        .rowsBetween(*preceding_frame)
    )
    prev_blocks_max = (
        bucketed.groupBy(*key, "block")
        .agg(F.max(value_col).alias("block_max"))
        .select(
            *key, "block", F.max("block_max").over(cross_block_window).alias("carried")
        )
    )
    return (
        bucketed.withColumn("in_block", F.max(value_col).over(block_window))
        .join(prev_blocks_max, [*key, "block"])
        .select(*rows.columns, greatest("in_block", "carried").alias("earlier_max"))
    )


@dataclass(frozen=True)
class TrailingWindow:
    """Rolling metrics over a period ending at each row, with a maximum lookback of ``reach``.

    A period excludes its start and includes the current row. Sums and counts are differences of running totals, so
    their cost does not grow with the number of rows in a period.
    """

    key: Sequence[str]
    time: str
    reach: timedelta

    def apply(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Add a column for each of ``metrics``, which are expressions built with this object's other methods."""
        lookback_micros = self.reach // MICROSECOND
        block_size = 2 * lookback_micros
        block_start = col("tick") - pmod("tick", block_size)
        overlaps_next = col("tick") + lookback_micros >= block_start + block_size
        blocks = when(
            overlaps_next, array(block_start, block_start + block_size)
        ).otherwise(array(block_start))
        return (
            rows.withColumn("tick", epoch_micros(col(self.time)))
            .withColumn("block", explode(blocks))
            .withColumns(metrics)
            .filter(col("tick") >= col("block"))
            .drop("tick", "block")
        )

    def count(self, value_col: str, period: timedelta) -> Column:
        """Count the non-null values in the period."""
        return self._gain(F.count(value_col), period)

    def exact_sum(self, value_col: str, period: timedelta) -> Column:
        """Return the decimal sum over the period, or null if all values are null."""
        totals = (
            self._gain(F.sum(part), period)
            for part in split_sum_parts(col(value_col)).values()
        )
        return when(self.count(value_col, period) > 0, combine_sum_parts(totals))

    def value_before(self, value_col: str, period: timedelta) -> Column:
        """Return the value from the row exactly ``period`` earlier, or null if there is none."""
        offset = -(period // MICROSECOND)
        return F.max(value_col).over(self._frame(offset, offset))

    def previous(self, value_col: str, max_gap: timedelta | None = None) -> Column:
        """Return the preceding row's value if that row is at most ``max_gap`` earlier (default: ``reach``)."""
        block_window = Window.partitionBy(*self.key, "block").orderBy("tick")
        is_within_gap = (
            col("tick") - lag("tick").over(block_window)
            <= (max_gap or self.reach) // MICROSECOND
        )
        return when(is_within_gap, lag(value_col).over(block_window))

    def streak(self, counts: Column, breaks: Column) -> Column:
        """Count the rows within ``reach`` that match ``counts`` since the last row that matched ``breaks``."""
        window = self._frame(Window.unboundedPreceding, Window.currentRow)
        total = count_if(counts).over(window)
        return least(
            total - F.max(when(breaks, total)).over(window),
            self._gain(count_if(counts), self.reach),
        )

    def _gain(self, aggregate: Column, period: timedelta) -> Column:
        running_total = aggregate.over(
            self._frame(Window.unboundedPreceding, Window.currentRow)
        )
        total_at_start = aggregate.over(
            self._frame(Window.unboundedPreceding, -(period // MICROSECOND))
        )
        return running_total - coalesce(total_at_start, lit(0))

    def _frame(self, start: int, end: int) -> WindowSpec:
        return (
            Window.partitionBy(*self.key, "block")
            .orderBy("tick")
            .rangeBetween(start, end)
        )
