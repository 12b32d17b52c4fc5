"""Numeric parsing, summation and rounding."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, nanvl, rint, when, zeroifnull

DECIMAL_NUMBER = r"[-+]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"

# Values below each limit fit its decimal type, with headroom to sum ten billion of them. A double above the
# first limit has at most seven decimal places.
_SMALL_TYPE, _SMALL_LIMIT = "decimal(28,18)", 1e10
_LARGE_TYPE, _LARGE_LIMIT = "decimal(28,7)", 1e21
# Common type for combining small and large values.
_COMBINED_DECIMAL_TYPE = "decimal(37,16)"


def is_finite(value: Column) -> Column:
    """Return whether the value is finite: false for NaN or infinity, null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark would otherwise sort NaN above every number."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces and tabs; return null if invalid."""
    return when(
        text.rlike(rf"\A[ \t]*+{DECIMAL_NUMBER}[ \t]*+\z"),
        finite_or_null(text.try_cast("double")),
    )


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a double half to even (2.5 becomes 2) and normalise negative zero (-0.4 becomes 0.0)."""
    return (rint(value) if digits == 0 else bround(value, digits)) + 0.0


def split_sum_parts(value: Column) -> dict[str, Column]:
    """Route the value by magnitude to one of three separately summed columns: small decimal, large decimal or double.

    The double holds values too large for a decimal sum, such as fill values, which must not be lost or fail the job.
    """
    magnitude = F.abs(value)
    return {
        "small": when(magnitude < _SMALL_LIMIT, value.cast(_SMALL_TYPE)),
        "large": when(
            (magnitude >= _SMALL_LIMIT) & (magnitude < _LARGE_LIMIT),
            value.cast(_LARGE_TYPE),
        ),
        "oversize": when(magnitude >= _LARGE_LIMIT, value),
    }


def combine_sum_parts(
    totals: Iterable[Column], finalize: Callable[[Column], Column] = lambda total: total
) -> Column:
    """Combine the sums of the ``split_sum_parts`` columns into a double.

    ``finalize`` is applied before a decimal total is cast to double, so it can divide and round exactly.
    """
    small, large, oversize = totals
    decimal_sum = zeroifnull(small).cast(_COMBINED_DECIMAL_TYPE) + large.try_cast(
        _COMBINED_DECIMAL_TYPE
    )
    approx_sum = sum(
        zeroifnull(total).cast("double") for total in (oversize, large, small)
    )
    return (
        when(oversize.isNull() & large.isNull(), finalize(small).cast("double"))
        .when(
            oversize.isNull() & (F.abs(large) < _LARGE_LIMIT),
            finalize(decimal_sum).cast("double"),
        )
        .otherwise(finalize(approx_sum))
    )


def exact_sum(value: Column) -> Column:
    """Sum a group using decimal arithmetic, so 0.1 + 0.2 + 2.2 is 2.5 regardless of partitioning."""
    return combine_sum_parts(map(F.sum, split_sum_parts(value).values()))


def exact_difference(left: Column, right: Column) -> Column:
    """Compute ``left - right`` using decimal arithmetic, so 8.3 - 3.3 is exactly 5."""
    decimal_diffs = (
        (left.try_cast(dtype) - right.try_cast(dtype)).cast("double")
        for dtype in (_SMALL_TYPE, _COMBINED_DECIMAL_TYPE)
    )
    return coalesce(*decimal_diffs, left - right)
