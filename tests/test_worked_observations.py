"""Edge-case tests for observation queries, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from ridgecast.functions.times import HOUR, MINUTE
from ridgecast.operators.observations.sequences import stuck_sensors
from ridgecast.session import temporary_settings
from tests.support import create_df, collect_sorted, count_operator_output_rows
from tests.worked import (
    jan_date,
    jan_timestamp,
    make_station_locations,
    make_station_meta,
    make_observation,
)


def test_gap_of_exactly_six_hours_does_not_end_storm(worked):
    rows = [
        make_observation(
            jan_timestamp(5, "21:00"), hourly_precip=1.0, wind_max=10.0, snowpack=100.0
        ),
        make_observation(jan_timestamp(6, "00:00"), hourly_precip=0.0, wind_max=50.0),
        make_observation(jan_timestamp(6, "03:00"), hourly_precip=2.0, snowpack=104.0),
        make_observation(jan_timestamp(6, "06:00"), hourly_precip=-1.0, wind_max=99.0),
        make_observation(jan_timestamp(6, "09:01"), hourly_precip=0.5, snowpack=110.0),
    ]
    assert worked("storm_events", observations=rows) == [
        ("1", jan_timestamp(5, "21:00"), jan_timestamp(6, "03:00"), 2, 3.0, 50.0, 4.0),
        ("1", jan_timestamp(6, "09:01"), jan_timestamp(6, "09:01"), 1, 0.5, None, None),
    ]


def test_reporting_gap_must_exceed_twice_the_smallest_modal_interval(worked):
    rows = [
        make_observation(jan_timestamp(5) + minutes * MINUTE)
        for minutes in (0, 20, 40, 100, 160, 200, 241)
    ]
    assert worked("reporting_gaps", observations=rows) == [
        ("1", jan_timestamp(5, "00:40"), jan_timestamp(5, "01:40"), 60, 20, 2),
        ("1", jan_timestamp(5, "01:40"), jan_timestamp(5, "02:40"), 60, 20, 2),
        ("1", jan_timestamp(5, "03:20"), jan_timestamp(5, "04:01"), 41, 20, 2),
    ]


def test_interpolation_only_fills_gaps_up_to_six_hours(worked):
    temps = {
        "00:30": 0.0,
        "01:30": 2.0,
        "02:00": 3.0,
        "04:00": None,
        "08:00": 9.0,
        "14:01": 0.0,
    }
    actual = worked(
        "hourly_temperature",
        observations=[
            make_observation(jan_timestamp(5, time_of_day), temp=temp)
            for time_of_day, temp in temps.items()
        ],
    )
    expected_by_hour = enumerate([1, 3, 4, 5, 6, 7, 8, 9], start=1)
    assert actual == [
        ("1", jan_timestamp(5) + hour * HOUR, temp, hour not in (2, 8))
        for hour, temp in expected_by_hour
    ]


def test_stuck_sensor_requires_four_identical_readings_spanning_six_hours(worked):
    readings = {
        0: (1, 0),
        2: (1, 0),
        3: (None, 0),
        4: (1, 0),
        6: (1, 5),
        7: (2, 6),
        10: (2, 7),
        20: (2, 8),
    }
    rows = [
        make_observation(
            jan_timestamp(5, "21:00") + hour * HOUR, temp=temp, wind_speed=wind
        )
        for hour, (temp, wind) in readings.items()
    ]
    assert worked("stuck_sensors", observations=rows) == [
        ("1", "temp", jan_timestamp(5, "21:00"), jan_timestamp(6, "03:00"), 1.0, 4)
    ]


def test_stuck_sensor_detection_filters_changing_values_before_aggregation(spark):
    rows = [
        ("1", jan_timestamp(5) + n * MINUTE, -1 if 1_300 <= n <= 1_700 else n, n)
        for n in range(2 * 1_440)
    ]
    series_df = create_df(
        spark,
        "station_number string, obs_time timestamp_ntz, temp double, wind_speed double",
        rows,
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            0
            < count_operator_output_rows(stuck_sensors(series_df), "HashAggregate")
            < 20
        )
    assert collect_sorted(stuck_sensors(series_df)) == [
        ("1", "temp", jan_timestamp(5, "21:40"), jan_timestamp(6, "04:20"), -1.0, 401)
    ]


def test_gauge_drop_of_exactly_five_mm_is_not_a_reset(worked):
    readings = [(8.3, 1.0), (3.3, None), (float("nan"), 2.0), (10.0, None), (4.9, None)]
    rows = [
        make_observation(
            jan_timestamp(5) + n * HOUR, precip_gauge_total=total, hourly_precip=precip
        )
        for n, (total, precip) in enumerate(readings)
    ]
    assert worked("gauge_check", observations=rows) == [("1", jan_date(5), 6.6, 1, 3.0)]


def test_masked_outlier_is_found_on_second_pass_and_exactly_three_sigma_is_kept(worked):
    temps_by_station = {"1": [100.0, 5.0] + [0.0] * 20, "2": [10.0] + [0.0] * 9}
    rows = [
        make_observation(jan_timestamp(5) + n * HOUR, station_id, temp=temp)
        for station_id in temps_by_station
        for n, temp in enumerate(temps_by_station[station_id])
    ]
    assert worked("temperature_outliers", observations=rows) == [
        ("1", jan_timestamp(5), 100.0, 1),
        ("1", jan_timestamp(5, "01:00"), 5.0, 2),
    ]


def test_climate_rollup_averages_over_rows_and_does_not_count_zero_as_frost(worked):
    rows = [
        make_observation(
            jan_timestamp(1) - HOUR, temp=-4.0, temp_min=-5.0, hourly_precip=1.0
        ),
        make_observation(jan_timestamp(1), temp=0.0, temp_min=0.0),
        make_observation(jan_timestamp(1), "2", temp=1.0, temp_max=2.0, wind_max=30.0),
    ]
    december = date(2024, 12, 1)
    assert worked("climate_rollup", observations=rows) == [
        ("month", None, december, 1, 1, 1, None, -5, None, 1, -4),
        ("month", None, jan_date(1), 2, 2, 0, 2, 0, 30, None, 0.5),
        ("network", None, None, 3, 3, 1, 2, -5, 30, 1, -1),
        ("station", "1", None, 2, 2, 1, None, -5, None, 1, -2),
        ("station", "2", None, 1, 1, 0, 2, None, 30, None, 1),
        ("station_month", "1", december, 1, 1, 1, None, -5, None, 1, -4),
        ("station_month", "1", jan_date(1), 1, 1, 0, None, 0, None, None, 0),
        ("station_month", "2", jan_date(1), 1, 1, 0, 2, None, 30, None, 1),
    ]


def test_wind_sectors_include_lower_bound_and_speed_classes_include_upper_bound(worked):
    winds = [(337.5, 3.6), (382.4, 1.4), (22.5, 25.2), (180.0, 61.3), (None, 5.0)]
    rows = [
        make_observation(
            jan_timestamp(5) + n * HOUR, wind_dir=bearing, wind_speed=speed
        )
        for n, (bearing, speed) in enumerate(winds)
    ]
    rows.append(make_observation(jan_timestamp(5), "2", wind_dir=0.0, wind_speed=1.0))
    assert worked(
        "wind_rose",
        observations=rows,
        station_meta=make_station_meta("Pass", has_wind=True),
    ) == [
        ("1", "N", "C", 2, 2.5, 0.5),
        ("1", "NE", "L", 1, 25.2, 0.25),
        ("1", "S", "X", 1, 61.3, 0.25),
    ]


def test_duplicate_conflicts_compare_by_value_and_treat_nan_as_null(worked):
    rows = [
        make_observation(jan_timestamp(5), None, temp=float("nan")),
        make_observation(jan_timestamp(5), None),
        make_observation(jan_timestamp(5), None, temp=1.0, road_status="wet"),
    ]
    rows += [
        make_observation(jan_timestamp(6), temp=0.0),
        make_observation(jan_timestamp(6), temp=-0.0),
    ]
    actual = worked("duplicate_conflicts", observations=rows)
    assert actual == [(1, None, "01/05/2025", "00:00", 3, 1, ["road_status", "temp"])]


def test_each_raw_row_has_exactly_one_quality_category(worked):
    rows = [
        make_observation(jan_timestamp(day), temp=temp)
        for day, temp in [(1, -30.0), (1, -50.0), (2, None), (3, -30.1), (4, -99.0)]
    ]
    actual = worked(
        "observation_quality",
        observations=[
            *rows,
            make_observation(jan_timestamp(5), temp=0.0, time_text="24:00"),
        ],
    )
    assert len(actual) == 11
    assert ("1", "temp", 6, 1, 1, 1, 2, 1, -99.0, -30.1) in actual


def test_station_is_stale_only_after_more_than_24_hours(worked):
    rows = [
        make_observation(jan_timestamp(18, "06:00"), snowpack=1.0, temp=-99.0),
        make_observation(jan_timestamp(18, "05:59"), "2", temp=0.0),
        make_observation(jan_timestamp(1), "9"),
    ]
    assert worked(
        "station_reconciliation",
        observations=rows,
        station_meta=make_station_meta(*"ABC", has_temp=True),
    ) == [
        ("1", "A", "reporting", 1, jan_timestamp(18, "06:00"), ["snowpack"], ["temp"]),
        ("2", "B", "stale", 1, jan_timestamp(18, "05:59"), [], []),
        ("3", "C", "silent", 0, None, [], ["temp"]),
        ("9", None, "unknown", 1, jan_timestamp(1), [], []),
    ]


def test_latest_valid_reading_skips_masked_and_future_values(worked):
    rows = [
        make_observation(jan_timestamp(18), temp=-2.0),
        make_observation(jan_timestamp(19, "06:00"), temp=-99.0, snowpack=7.0),
        make_observation(jan_timestamp(19, "06:01"), temp=5.0),
    ]
    assert worked(
        "latest_valid_readings",
        observations=rows,
        station_meta=make_station_meta("Pass"),
    ) == [
        ("1", "snowpack", "Pass", 7.0, jan_timestamp(19, "06:00"), 0),
        ("1", "temp", "Pass", -2.0, jan_timestamp(18), 1_800),
    ]


LAST_DAY_OBSERVATIONS = [
    make_observation(
        jan_timestamp(18, "06:01"), temp_max=3.0, hourly_precip=1.0, snowpack=50.0
    ),
    make_observation(
        jan_timestamp(18, "06:00"), temp_max=9.0, hourly_precip=9.0, snowpack=9.0
    ),
    make_observation(
        jan_timestamp(19, "06:00"),
        "2",
        temp=-1.0,
        temp_min=-4.0,
        hourly_precip=2.0,
        snowpack=56.0,
    ),
    make_observation(
        jan_timestamp(19, "06:00"), temp=8.0, hourly_precip=8.0, snowpack=88.0
    ),
    make_observation(jan_timestamp(19, "06:00"), temp_max=20.0, hourly_precip=20.0),
]


def test_24h_summary_excludes_window_start_and_deduplicates_same_name_stations(worked):
    actual = worked(
        "station_summary_24h",
        observations=LAST_DAY_OBSERVATIONS,
        station_meta=make_station_meta("Pass", "Pass"),
    )
    assert actual == [
        ("Pass", jan_timestamp(19, "06:00"), 2, 3.0, -1.0, -4.0, 3.0, 56.0, 6.0)
    ]


def test_streaming_summary_sums_same_name_stations_and_ignores_duplicate_rows(worked):
    actual = worked(
        "stream_station_summary",
        observations=LAST_DAY_OBSERVATIONS,
        station_meta=make_station_meta("Pass", "Pass"),
    )
    assert actual == [
        ("Pass", jan_timestamp(19, "06:00"), None, -1.0, -4.0, 10.0, 56.0, 6.0)
    ]


def test_freezing_level_requires_300m_elevation_range_and_lapse_rate_of_two_degrees_per_km(
    worked,
):
    names = ["Foot (100m)", "Bend (399m)", "Top (400m)", "Hut (900m) old"]
    temps_by_hour = {
        0: [3.0, None, 0.0, 9.0],
        1: [0.6, None, 0.0],
        2: [-3.0, None, 0.0],
        3: [1.0, 0.0, None],
    }
    rows = [
        make_observation(jan_timestamp(5) + hour * HOUR, str(n), temp=temp)
        for hour in temps_by_hour
        for n, temp in enumerate(temps_by_hour[hour], 1)
    ]
    rows.append(make_observation(jan_timestamp(5, "00:59"), "3", temp=2.4))
    tables = {
        "observations": rows,
        "station_meta": make_station_meta(*names),
        "forecast_stations": make_station_locations(*names),
    }
    assert worked("freezing_level", **tables) == [
        ("Bend (399m)", jan_timestamp(5, "00:00"), 2, 100, 400, -6.0, 600.0),
        ("Bend (399m)", jan_timestamp(5, "01:00"), 2, 100, 400, -2.0, 400.0),
        ("Bend (399m)", jan_timestamp(5, "02:00"), 2, 100, 400, 10.0, None),
    ]


def test_infill_uses_best_available_donor_with_enough_overlapping_hours(worked):
    def make_series(station_id, hours, scale, offset):
        return [
            make_observation(
                jan_timestamp(7) + hour * HOUR,
                station_id,
                temp=hour % 5 * scale + offset,
            )
            for hour in hours
        ]

    rows = make_series("1", [*range(48), 54], 2.0, 1.0) + make_series(
        "2", [*range(1, 48), 48, 51], 1.0, 0.0
    )
    rows += make_series("3", [*range(48), 48], 1.0, 0.0) + make_series(
        "4", [*range(48), 48, 49], 1.0, 7.0
    )
    rows += make_series("5", range(54), 0.0, 3.0) + make_series(
        "6", range(54), 1.0, 0.0
    )
    tables = {
        "station_meta": make_station_meta(*"ABBBCA"),
        "forecast_stations": make_station_locations(*"ABC"),
    }
    assert worked("temperature_infill", observations=rows, **tables) == [
        ("1", jan_timestamp(9, "00:00"), 7.0, "3", 1.0, 48),
        ("1", jan_timestamp(9, "01:00"), 9.0, "4", 1.0, 48),
    ]


def test_infill_covers_every_week_with_donor_data_in_multi_decade_outage(worked):
    # Week buckets start on Thursdays, so 2 and 9 January are bucket boundaries.
    reset_time = jan_timestamp(1).replace(year=2001)
    missing_times = [
        reset_time + HOUR,
        jan_timestamp(1, "23:00"),
        jan_timestamp(2),
        jan_timestamp(8, "23:00"),
    ]
    rows = [
        make_observation(
            jan_timestamp(9) + hour * HOUR,
            station_id,
            temp=hour % 5 + float(station_id),
        )
        for hour in range(48)
        for station_id in "12"
    ]
    rows += [
        make_observation(reset_time + MINUTE, temp=0.0),
        *(
            make_observation(time, "2", temp=9.0)
            for time in (reset_time, *missing_times)
        ),
    ]
    tables = {
        "observations": rows,
        "station_meta": make_station_meta(*"AB"),
        "forecast_stations": make_station_locations(*"AB"),
    }
    assert worked("temperature_infill", **tables) == [
        ("1", time, 8.0, "2", 1.0, 48) for time in missing_times
    ]
