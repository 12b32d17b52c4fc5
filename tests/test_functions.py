"""Edge-case tests for the column expressions."""

from __future__ import annotations

import csv
import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from ridgecast.functions import numbers, text, times, wind
from tests.support import at, evaluate, create_df

NAN, INF = float("nan"), float("inf")


def assert_cases(spark, function, schema, cases):
    assert (
        dict(zip(cases, evaluate(spark, function, schema, cases), strict=True)) == cases
    )


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid = {"-12.5": -12.5, " +1.2e-05\t": 1.2e-05, "5.": 5.0, ".5": 0.5, "007": 7.0}
    invalid = dict.fromkeys(
        [
            "",
            ".",
            "1..5",
            "nan",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "1,5",
            "١",
            "1\n",
            None,
        ]
    )
    assert_cases(spark, numbers.parse_decimal, "text string", valid | invalid)


def test_rounds_half_to_even_and_normalises_negative_zero(spark):
    rounded = evaluate(
        spark, numbers.round_half_even, "value double", [0.5, 1.5, 2.5, -2.5, -0.4]
    )
    assert rounded == [0, 2, 2, -2, 0]
    assert math.copysign(1, rounded[-1]) == 1


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1, 0.2, 2.2], 2.5),
        ([None, None], None),
        ([None, 0.0], 0.0),
        ([10000000000.1, -1e10, 0.4], 0.5),
        ([9.999e20, 0.5, -9.999e20], 0.5),
        ([9e20, 9e20, 1.0], 1.8e21),
        ([1e300, 0.5, -1e300], 0.5),
    ],
)
def test_exact_sum(spark, values, total):
    values_df = create_df(spark, "value double", [(value,) for value in values])
    assert values_df.agg(numbers.exact_sum(col("value"))).first()[0] == total


def test_parse_obs_time_requires_valid_values_and_strict_format(spark):
    valid = {
        ("1/5/2024", "7:05"): at("2024-01-05 07:05"),
        ("01/05/2024", "07:5"): at("2024-01-05 07:05"),
        ("2/29/2024", "23:59"): at("2024-02-29 23:59"),
        ("3/9/2025", "2:30"): at("2025-03-09 02:30"),
    }
    invalid_dates = [
        "2/29/2025",
        "13/1/2024",
        "1/5/24",
        "1/5/0000",
        " 1/5/2024",
        "1/5/2024 7:05",
        "2024-01-05",
        None,
    ]
    invalid_times = ["24:00", "7:60", "7:05:10", "0705", "7:05\n", "７:05", None]
    invalid = [(date, "7:05") for date in invalid_dates] + [
        ("1/5/2024", time) for time in invalid_times
    ]
    invalid.append(("1/5/2024 7:05", None))
    assert_cases(
        spark,
        times.parse_obs_time,
        "date string, clock string",
        valid | dict.fromkeys(invalid),
    )


def test_parses_iso_timestamps(spark):
    invalid = dict.fromkeys(
        [
            "2025-01-20T04:15",
            "2025-01-20 04:15:00",
            "2025-01-20T04:15:60",
            "2025-02-30T00:00:00",
        ]
    )
    assert_cases(
        spark,
        times.parse_iso_time,
        "text string",
        invalid | {"2025-01-20T04:15:00": at("2025-01-20 04:15")},
    )
    offset_cases = {
        "2025-03-09T04:30:00.25+02:00": at("2025-03-09 02:30:00.250"),
        "2025-01-20T23:00-0130": at("2025-01-21 00:30"),
        "2025-01-20T04:15:00Z": at("2025-01-20 04:15"),
        "2025-01-20T04:15:00": None,
    }
    assert_cases(spark, times.parse_offset_time, "text string", offset_cases)


def test_time_arithmetic_ignores_dst_transitions(spark):
    timestamp = at("2025-03-09 02:30:00.000001")

    def apply_time_functions(time_col):
        return struct(
            times.floor_time(time_col, times.HOUR),
            times.ceil_time(time_col, times.MINUTE),
            times.minutes_between(
                times.timestamp_ntz_lit(at("2025-03-09 01:30")), time_col
            ),
            times.from_epoch_micros(times.epoch_micros(time_col)),
            times.format_hhmm(time_col),
        )

    actual = evaluate(
        spark,
        apply_time_functions,
        "time timestamp_ntz",
        [timestamp, at("1969-12-31 23:59:59.5"), None],
    )
    assert tuple(actual[0]) == (
        at("2025-03-09 02:00"),
        at("2025-03-09 02:31"),
        60,
        timestamp,
        "0230",
    )
    assert tuple(actual[1])[:2] == (at("1969-12-31 23:00"), at("1970-01-01"))
    assert set(actual[2]) == {None}


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="zone-less"):
        times.timestamp_ntz_lit(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_wind_classes_include_their_upper_bound(spark):
    speeds = [-1, 1, 1.01, 7, 7.01, 11, 11.01, 17, 17.01, NAN, None]
    assert evaluate(spark, wind.wind_class, "speed double", speeds) == [
        *"CCLLMMSSX",
        None,
        None,
    ]


def test_wind_axis_is_truncated_toward_zero(spark):
    inflow_cases = dict.fromkeys([0, 134.9, 315, 360, -100, -224.9, -405], True)
    outflow_cases = dict.fromkeys([135, 225, 314.9, -225, 495], False)
    assert_cases(
        spark,
        wind.is_inflow,
        "direction double",
        inflow_cases | outflow_cases | {None: None},
    )


def test_compass_sectors_include_their_lower_bound(spark):
    sectors = {
        0: "N",
        22.4: "N",
        22.5: "NE",
        180: "S",
        337.4: "NW",
        337.5: "N",
        400: "NE",
    }
    assert_cases(spark, wind.compass_sector, "direction double", sectors)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a ,"\\', min_size=1, max_size=12), min_size=150, max_size=150))
def test_split_cells_matches_stdlib_csv_reader(spark, lines):
    assert evaluate(spark, text.split_cells, "line string", lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_cells_keeps_long_quoted_cell_intact(spark):
    line = '"' + 'a"",' * 200_000 + '",b'
    assert evaluate(spark, text.split_cells, "line string", [line]) == [
        ['a",' * 200_000, "b"]
    ]


def test_parse_strict_json_validates_entire_input(spark):
    valid = {
        " [] ": "array",
        "{}": "object",
        '"3.5"': "string",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    invalid = dict.fromkeys(
        [
            "",
            "[] x",
            "[][]",
            "[], 1",
            "[]]",
            "[1,]",
            "[1",
            "[NaN]",
            "['a']",
            "[01]",
            None,
        ]
    )
    assert_cases(
        spark,
        lambda body: text.json_type(text.parse_strict_json(body)),
        "body string",
        valid | invalid,
    )
