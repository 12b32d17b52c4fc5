"""Zone-less timestamps.

``timestampdiff``, ``date_trunc`` and ``date_format`` pass through the session's time zone and go wrong on
days when its clocks change. The expressions here use interval arithmetic and field extraction instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    hour,
    lit,
    lpad,
    minute,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_OBS_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN
_ISO_MINUTE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = "(?:Z|[-+][0-9]{2}(?::?[0-9]{2})?)"


def timestamp_ntz_lit(value: datetime) -> Column:
    """A zone-less literal. ``lit`` would read the value in the zone of the Python process."""
    if value.tzinfo is not None:
        raise ValueError(
            f"times are zone-less and on the data's own clock, but got {value.isoformat()}"
        )
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Microseconds since 1970."""
    return _interval_to_micros(time - timestamp_ntz_lit(_EPOCH))


def _interval_to_micros(interval: Column) -> Column:
    return (interval.cast("decimal(18,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """The inverse of ``epoch_micros``."""
    return timestamp_ntz_lit(_EPOCH) + lit(MICROSECOND) * micros


def floor_time(time: Column, period: timedelta) -> Column:
    """The start of the period that holds ``time``; periods are counted from 1970."""
    return time - lit(MICROSECOND) * pmod(epoch_micros(time), period // MICROSECOND)


def ceil_time(time: Column, period: timedelta) -> Column:
    """The first period boundary at or after ``time``."""
    return floor_time(time + lit(period - MICROSECOND), period)


def time_of_day(time: Column) -> Column:
    """The interval since midnight."""
    return time - time.cast("date").cast("timestamp_ntz")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """How many periods, with their fraction, lie between ``start`` and ``end``."""
    return _interval_to_micros(end - start) / (period // MICROSECOND)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``."""
    return ((end - start).cast("long") / 60).cast("long")


def parse_obs_date(date_text: Column) -> Column:
    """A real month/day/year date, zero-padded or not; else null."""
    return when(
        date_text.rlike(rf"\A{_OBS_DATE_PATTERN}\z"),
        _to_year_first_date(date_text).try_cast("date"),
    )


def parse_obs_time(date_text: Column, time_text: Column) -> Column:
    """The time that a station spelt as month/day/year and hour:minute; null if that is no real time."""
    well_formed = concat_ws(" ", date_text, time_text).rlike(
        rf"\A{_OBS_DATE_PATTERN} [0-9]{{1,2}}:[0-9]{{1,2}}\z"
    )
    return when(
        well_formed,
        concat(_to_year_first_date(date_text), lit(" "), time_text).try_cast(
            "timestamp_ntz"
        ),
    )


def _to_year_first_date(date_text: Column) -> Column:
    month_day = replace(substring_index(date_text, "/", 2), lit("/"), lit("-"))
    return concat(substring_index(date_text, "/", -1), lit("-"), month_day)


def parse_iso_time(text: Column, suffix: str = "") -> Column:
    """A real time in exactly the form 2025-01-20T04:15:00, followed by ``suffix``; else null."""
    well_formed = text.rlike(rf"\A{_ISO_MINUTE_PATTERN}:[0-9]{{2}}{suffix}\z")
    return when(well_formed, text.substr(1, 19).try_cast("timestamp_ntz"))


def parse_offset_time(text: Column) -> Column:
    """An ISO time with an offset, given in UTC; null for any other text."""
    well_formed = text.rlike(
        rf"\A{_ISO_MINUTE_PATTERN}(?::[0-9]{{2}}(?:\.[0-9]+)?)?{_UTC_OFFSET_PATTERN}\z"
    )
    with_seconds = regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    return when(
        well_formed, from_epoch_micros(unix_micros(with_seconds.try_cast("timestamp")))
    )


def format_iso_timestamp(time: Column) -> Column:
    """The time written like 2025-01-20T04:15:00, with a fraction only if it has one."""
    return replace(time.cast("string"), lit(" "), lit("T"))


def format_hhmm(time: Column) -> Column:
    """Hour and minute as four digits, like 0705."""
    return lpad((hour(time) * 100 + minute(time)).cast("string"), 4, "0")


def format_duration(duration: timedelta) -> str:
    """A duration as ``window`` takes it."""
    return f"{duration // MICROSECOND} microseconds"
