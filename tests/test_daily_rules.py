"""Tests for daily aggregation rules against hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest

from ridgecast import catalogue
from ridgecast.catalogue import RULE_STATS, Catalogue, Layer
from ridgecast.functions.times import HOUR
from ridgecast.operators.forecast.daily import DailyRules, daily_forecast
from ridgecast.presets import GLOBAL_MODELS
from tests.support import at, create_df

RUN_DATE = date(2024, 11, 14)
ALL_RULES_CATALOGUE = Catalogue(tuple(Layer(rule, rule, rule) for rule in RULE_STATS))
STATIONS = [("Pass", "SW", "NE"), ("Same", "W", "W"), ("Half", None, "E")]


def compute_daily_rows(spark, samples, rules=DailyRules()):
    """Compute daily forecast rows from (station, layer, hours since run start, value) samples, given oldest first."""
    rows = [
        (seq, RUN_DATE, station, layer, at(str(RUN_DATE)) + hours * HOUR, value)
        for seq, (station, layer, hours, value) in enumerate(samples)
    ]
    stations_df = create_df(
        spark, "station string, wind_in string, wind_out string", STATIONS
    )
    return daily_forecast(
        create_df(spark, "forecast_samples", rows),
        ALL_RULES_CATALOGUE,
        stations_df,
        rules,
    ).collect()


def non_null_cells(rows):
    cells = {
        (row.station, row.layer, row.stat, (row.day - RUN_DATE).days): row.value_text
        or row.value_num
        for row in rows
    }
    return {key: value for key, value in cells.items() if value is not None}


def make_hourly_samples(layer, values, station="Pass", day=0):
    return [
        (station, layer, 24 * day + hour, value) for hour, value in enumerate(values)
    ]


def test_each_aggregation_rule(spark):
    samples = [
        *make_hourly_samples("min_max", [-2.5, 0.4, 3.5, float("nan")]),
        *make_hourly_samples("mean", [1, 2, 3, 4]),
        *make_hourly_samples("total", [0.1, 0.2, 2.2]),
        *make_hourly_samples("total", [9.999e20, 1], day=1),
        *make_hourly_samples("snow_depth", [50, 25]),
        *make_hourly_samples("wind_direction", [225, 230, 10]),
        *make_hourly_samples("wind_class", [2, 3, 8, 9, 20]),
        *make_hourly_samples("raw_mode", [20, 20, 9.5, 9.5, 30]),
        *make_hourly_samples("snapshot", [40.5, 70], day=1),
    ]
    assert {
        key[1:]: value
        for key, value in non_null_cells(compute_daily_rows(spark, samples)).items()
    } == {
        ("min_max", "min", 0): -2,
        ("min_max", "max", 0): 4,
        ("mean", "mean", 0): 2,
        ("total", "total", 0): 2,
        ("total", "total", 1): 9.999e20,
        ("snow_depth", "5%", 0): 2,
        ("snow_depth", "10%", 0): 1,
        ("wind_direction", "mode", 0): "NE",
        ("wind_class", "mode", 0): "L,M",
        ("raw_mode", "mode", 0): "9.5,20.0",
        ("snapshot", "snapshot", 0): 40,
    }


def test_tied_equal_and_missing_wind_labels(spark):
    stations = ["Pass", "Same", "Half", "Unlisted"]
    samples = [
        sample
        for station in stations
        for sample in make_hourly_samples("wind_direction", [0, 180], station)
    ]
    labels = {
        key[0]: label
        for key, label in non_null_cells(compute_daily_rows(spark, samples)).items()
    }
    assert labels == {"Pass": "NE,SW", "Same": "W", "Half": "E,~", "Unlisted": "~"}


def test_station_without_valid_samples_gets_full_grid_of_nulls(spark):
    out_of_scope = [
        ("Pass", "total", -1, 5),
        ("Pass", "total", 16 * 24, 5),
        ("Pass", "snapshot", 0, 5),
        ("Pass", "x", 1, 5),
    ]
    superseded_by_null = [("Half", "total", 1, 5), ("Half", "total", 1, None)]
    rows = compute_daily_rows(spark, out_of_scope + superseded_by_null)
    assert (
        len({(row.station, row.position, row.day) for row in rows})
        == len(rows)
        == 2 * 10 * 16
    )
    assert non_null_cells(rows) == {}


def test_horizon_snapshot_time_offset_divisors_and_rounding_are_configurable(spark):
    rules = DailyRules(
        horizon_days=2,
        snapshot_clock=6 * HOUR,
        utc_offset=-8 * HOUR,
        snow_divisors=(80, 0.5),
        digits=2,
    )
    snow_samples = [
        ("Pass", "snow_depth", 7, 99),
        ("Pass", "snow_depth", 8, 1),
        ("Pass", "snow_depth", 31, 1),
    ]
    rows = compute_daily_rows(
        spark,
        [*snow_samples, ("Pass", "snapshot", 38, 0.135), ("Pass", "snapshot", 32, 99)],
        rules,
    )
    assert len(rows) == 10 * 2
    aggregates = {key[2:]: value for key, value in non_null_cells(rows).items()}
    assert aggregates == {("5%", 0): 0.02, ("10%", 0): 4, ("snapshot", 0): 0.14}


def test_day_boundaries_use_named_time_zone(spark):
    # Sydney is on daylight saving time (UTC+11) in November.
    samples = [("Pass", "total", 12, 1), ("Pass", "total", 13, 2)]
    totals = non_null_cells(
        compute_daily_rows(spark, samples, DailyRules(time_zone="Australia/Sydney"))
    )
    assert {key[-1]: total for key, total in totals.items()} == {0: 1, 1: 2}


@pytest.mark.parametrize(
    "rules",
    [
        {"horizon_days": 0},
        {"snapshot_clock": 24 * HOUR},
        {"utc_offset": HOUR, "time_zone": "UTC"},
    ],
)
def test_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        DailyRules(**rules)


def test_measures_are_labelled_in_report_order():
    measures = GLOBAL_MODELS.measures
    assert (len(GLOBAL_MODELS.layers), len(measures)) == (24, 30)
    assert [measure.label("layer") for measure in measures[:2]] == [
        "GDPS.ETA_TT_min",
        "GDPS.ETA_TT_max",
    ]
    suffixes = [
        measure.label("description").removeprefix(measure.layer.description)
        for measure in measures[:9]
    ]
    assert suffixes == [
        " Min",
        " Max",
        " Mean",
        " Mean",
        " Total",
        " 5%",
        " 10%",
        "",
        "",
    ]


def test_rejects_catalogue_table_exceeding_max_layers(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "MAX_LAYERS", 1)
    with pytest.raises(ValueError, match="at most 1 layers"):
        Catalogue.from_table(
            create_df(
                spark, "model_layers", [("a", 0, "A", "mean"), ("b", 1, "B", None)]
            )
        )
