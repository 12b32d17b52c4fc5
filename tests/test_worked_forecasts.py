"""Edge-case tests for fetch, forecast and telemetry queries, with hand-computed expected results."""

from __future__ import annotations

import json

from ridgecast.functions.times import HOUR
from tests.worked import (
    catalogue,
    jan_date,
    listing,
    jan_timestamp,
    make_station_locations,
    make_station_meta,
    request,
    sample,
    make_observation,
)

TEMP_LAYER = "det.temp"
PASS_STATION_TABLES = {"station_meta": make_station_meta("Pass")}


def make_forecast_plan_inputs(run_day):
    """Build input tables for two stations and a run with three time steps of one layer."""
    layers = catalogue({TEMP_LAYER: "min_max", "unlisted": None})
    return {
        "forecast_stations": make_station_locations("Pass", "Top"),
        "model_layers": layers,
        "capability_docs": [listing(run_day, TEMP_LAYER)],
    }


def attempts(station, time_of_day, *statuses):
    return [
        request(
            21,
            TEMP_LAYER,
            jan_timestamp(21, time_of_day),
            station,
            status=status,
            body=b"value_0 = 1",
        )
        for status in statuses
    ]


FETCH_ATTEMPTS = [
    *attempts("Pass", "00:00", 503, None, 200),
    *attempts("Pass", "03:00", 503, 503, 503, 200),
    *attempts("Pass", "06:00", 503, 429),
    *attempts("Top", "01:00", 200),
]


def test_fetch_resume_skips_requests_that_succeeded_or_had_three_attempts(worked):
    assert worked(
        "fetch_resume", point_responses=FETCH_ATTEMPTS, **make_forecast_plan_inputs(21)
    ) == [
        ("Pass", TEMP_LAYER, jan_timestamp(21, "06:00"), 1, True),
        *(
            ("Top", TEMP_LAYER, jan_timestamp(21, time_of_day), 3, False)
            for time_of_day in ("00:00", "03:00", "06:00")
        ),
    ]


def test_series_completion_ignores_successful_fourth_attempt(worked):
    responses = FETCH_ATTEMPTS + [
        response
        for time_of_day in ("00:00", "03:00", "06:00")
        for response in attempts("Top", time_of_day, 200)
    ]
    assert worked(
        "stream_series_completion",
        point_responses=responses,
        **make_forecast_plan_inputs(21),
    ) == [
        (jan_date(21), "Pass", TEMP_LAYER, 1, 1, 1, "failed"),
        (jan_date(21), "Top", TEMP_LAYER, 3, 0, 0, "complete"),
    ]


def test_preflight_assigns_first_matching_status_to_each_capability_doc(worked):
    bodies = [None, "", "<Error>busy</Error>"]
    documents = [
        *({"run_date": jan_date(20), "body": body} for body in bodies),
        listing(20, "other"),
        listing(20, TEMP_LAYER),
    ]
    expected_failures = enumerate(
        ["no_reply", "ill_formed", "no_layers", "no_match"], start=1
    )
    assert worked(
        "forecast_preflight",
        **make_forecast_plan_inputs(20) | {"capability_docs": documents},
    ) == [
        *(
            (doc_id, jan_date(20), status, [TEMP_LAYER, "unlisted"], 0)
            for doc_id, status in expected_failures
        ),
        (5, jan_date(20), "go", ["unlisted"], 6),
    ]


def test_fetch_health_windows_include_start_time_and_late_rows(worked):
    calls = [
        ("00:00", 200, 1),
        ("00:10", 429, 7),
        ("00:09:59", None, 2),
        ("00:05", 429, 6),
        ("00:01", 200, 3),
    ]
    rows = [
        {
            "layer": TEMP_LAYER,
            "sent_at": jan_timestamp(20, sent_at),
            "status": status,
            "seconds": latency,
        }
        for sent_at, status, latency in calls
    ]
    assert worked("stream_fetch_health", point_responses=rows) == [
        (TEMP_LAYER, jan_timestamp(20, "00:00"), 4, 2, 1, 0.5, 3.0, 6.0),
        (TEMP_LAYER, jan_timestamp(20, "00:10"), 1, 1, 1, 1.0, 7.0, 7.0),
    ]


def test_completeness_classifies_planned_steps_as_filled_blank_or_missing(worked):
    values = [
        ("00:00", None),
        ("00:00", 1.0),
        ("01:00", 1.0),
        ("06:00", 1.0),
        ("06:00", float("nan")),
    ]
    samples = [
        sample(7, TEMP_LAYER, jan_timestamp(7, time_of_day), value)
        for time_of_day, value in values
    ]
    assert worked(
        "sample_completeness", forecast_samples=samples, **make_forecast_plan_inputs(7)
    ) == [
        (jan_date(7), "Pass", TEMP_LAYER, 3, 1, 1, 1, jan_timestamp(7, "03:00")),
        (jan_date(7), "Top", TEMP_LAYER, 3, 0, 0, 3, jan_timestamp(7, "00:00")),
    ]


def test_run_changes_skip_null_runs_and_compare_rounded_values(worked):
    samples = [
        sample(run_day, "rain", jan_timestamp(9), value)
        for run_day, value in [(1, 2.5), (2, None), (3, 3.5)]
    ]
    actual = worked(
        "forecast_run_changes",
        forecast_samples=samples,
        model_layers=catalogue({"rain": "total"}),
    )
    assert actual == [
        (jan_date(3), "Pass", "rain", "total", jan_date(9), 4.0, jan_date(1), 2.0, 2.0)
    ]


def test_deaccumulation_does_not_double_count_after_running_total_drops(worked):
    totals = {
        jan_timestamp(1): 0.1,
        jan_timestamp(1, "06:00"): 0.3,
        jan_timestamp(1, "12:00"): 0.2,
        jan_timestamp(3): 0.3,
        jan_timestamp(4): 1.0,
    }
    samples = [
        sample(1, "det.precip_accum", time, total) for time, total in totals.items()
    ]
    assert worked("precip_deaccumulation", forecast_samples=samples) == [
        (jan_date(1), "Pass", jan_date(1), 0.2, 2, 1),
        (jan_date(1), "Pass", jan_date(3), 0.0, 1, 0),
        (jan_date(1), "Pass", jan_date(4), 0.7, 1, 0),
    ]


def test_snow_is_binned_at_135_and_315_degrees_and_wind_class_boundaries(worked):
    steps = [
        (1.0, 134.9, 7.0),
        (0.0, 315.0, 1.1),
        (2.0, 135.0, 7.1),
        (4.0, 314.9, 11.0),
        (9.0, None, 1.0),
    ]
    layers = ["det.snow", "det.wind_dir", "det.wind_speed"]
    samples = [
        sample(1, layers[k], jan_timestamp(1) + n * HOUR, step[k])
        for n, step in enumerate(steps)
        for k in range(3)
    ]
    assert worked(
        "snow_by_wind",
        forecast_samples=samples,
        forecast_stations=make_station_locations("Pass"),
    ) == [
        (jan_date(1), "Pass", "in", "L", 2, 1, 1.0),
        (jan_date(1), "Pass", "out", "M", 2, 2, 6.0),
    ]


def test_ensemble_consistency_allows_equal_values(worked):
    values = {
        "ens.temp.p25": 1.0,
        "ens.temp.p75": 1.0,
        "ens.rain.ge25": 90.0,
        "ens.rain.ge1": 41.0,
    }
    samples = [
        sample(1, layer, jan_timestamp(2), value)
        for layer, value in (values | {"ens.precip.ge1": 40.0}).items()
    ]
    actual = worked("ensemble_consistency", forecast_samples=samples)
    assert actual == [
        (
            jan_date(1),
            "Pass",
            jan_timestamp(2),
            "ens.rain.ge1",
            "ens.precip.ge1",
            41.0,
            40.0,
        )
    ]


def test_errors_are_scored_up_to_lead_day_fifteen(worked):
    times = [jan_timestamp(16), jan_timestamp(16, "23:00"), jan_timestamp(17)]
    samples = [
        sample(1, TEMP_LAYER, time, value)
        for time, value in zip(times, (9.0, 1.0, 0.0), strict=True)
    ]
    rows = [make_observation(time, temp=2.0) for time in times]
    actual = worked(
        "forecast_verification",
        forecast_samples=samples,
        observations=rows,
        **PASS_STATION_TABLES,
    )
    assert actual == [("Pass", TEMP_LAYER, 15, 2, 3.0, 4.0, 5.0)]


def test_wet_day_requires_twenty_readings_totalling_at_least_one_mm(worked):
    days = {3: (100.0, 20, 0.05), 5: (90.0, 20, 0.04), 7: (10.0, 19, 1.0)}
    samples = [
        sample(1, "ens.precip.ge1", jan_timestamp(day), probability)
        for day, (probability, _, _) in days.items()
    ]
    rows = [
        make_observation(jan_timestamp(day) - n * HOUR, hourly_precip=mm)
        for day, (_, count, mm) in days.items()
        for n in range(count)
    ]
    rows.append(make_observation(jan_timestamp(6), hourly_precip=1.0))
    actual = worked(
        "precip_reliability",
        forecast_samples=samples,
        observations=rows,
        **PASS_STATION_TABLES,
    )
    assert actual == [(9, 2, 0.95, 0.5, 0.405)]


def test_ensemble_coverage_includes_bounds_and_skips_inverted_quartiles(worked):
    quartiles = [(0.0, 2.0), (-1.0, 0.0), (0.5, 1.5), (-4.5, -0.5), (1.0, -1.0)]
    layers = ["ens.temp.p25", "ens.temp.p75"]
    samples = [
        sample(1, layers[k], jan_timestamp(2) + n * HOUR, bounds[k])
        for n, bounds in enumerate(quartiles)
        for k in (0, 1)
    ]
    rows = [make_observation(jan_timestamp(2) + n * HOUR, temp=0.0) for n in range(5)]
    actual = worked(
        "ensemble_coverage",
        forecast_samples=samples,
        observations=rows,
        **PASS_STATION_TABLES,
    )
    assert actual == [("Pass", 1, 1, 2, 1, 2.0)]


def test_as_of_join_matches_forecast_under_three_hours_old_and_excludes_future_runs(
    worked,
):
    forecasts = [(4, "01:00", 1.0), (5, "00:00", 2.0), (6, "02:00", 3.0)]
    samples = [
        sample(run_day, TEMP_LAYER, jan_timestamp(5, time_of_day), value)
        for run_day, time_of_day, value in forecasts
    ]
    rows = [
        make_observation(jan_timestamp(5, time_of_day))
        for time_of_day in ("02:59", "03:00", "04:00")
    ]
    assert worked(
        "forecast_at_observation",
        forecast_samples=samples,
        observations=rows,
        **PASS_STATION_TABLES,
    ) == [
        (
            1,
            "Pass",
            jan_timestamp(5, "02:59"),
            None,
            jan_date(5),
            jan_timestamp(5, "00:00"),
            2.0,
        ),
        (
            2,
            "Pass",
            jan_timestamp(5, "03:00"),
            None,
            jan_date(4),
            jan_timestamp(5, "01:00"),
            1.0,
        ),
        (3, "Pass", jan_timestamp(5, "04:00"), None, None, None, None),
    ]


def test_morning_briefing_ignores_older_runs(worked):
    samples = [
        sample(19, TEMP_LAYER, jan_timestamp(19), -6.5),
        sample(19, TEMP_LAYER, jan_timestamp(19, "12:00"), 1.5),
    ]
    samples.append(sample(18, "det.rain", jan_timestamp(19), 5.0))
    actual = worked(
        "morning_briefing",
        observations=[
            make_observation(
                jan_timestamp(2), temp=-3.0, snowpack=40.0, hourly_precip=1.0
            ),
            make_observation(jan_timestamp(3), "2"),
        ],
        station_meta=make_station_meta("Pass", "Top"),
        forecast_samples=samples,
        model_layers=catalogue({TEMP_LAYER: "min_max", "det.rain": "total"}),
        forecast_stations=make_station_locations("Pass"),
    )
    assert actual == [
        ("Pass", jan_timestamp(2), -3, 40, 1, jan_date(19), -6, 2, *[None] * 4),
        ("Top", jan_timestamp(3), *[None] * 10),
    ]


def test_bias_correction_requires_ten_training_pairs_before_cutoff(worked):
    times = [jan_timestamp(11, "14:00") + n * HOUR for n in range(11)]
    samples = [
        sample(7, TEMP_LAYER, time, float(n), station)
        for station in ("Pass", "Top")
        for n, time in enumerate(times)
    ]
    samples += [
        sample(12, TEMP_LAYER, jan_timestamp(13), 10.0, station)
        for station in ("Pass", "Top")
    ]
    rows = [
        make_observation(time, station_id, temp=2.0 * n + 1)
        for station_id in "12"
        for n, time in enumerate(times)
    ]
    del rows[len(times)]
    tables = {
        "forecast_samples": samples,
        "observations": rows,
        "station_meta": make_station_meta("Pass", "Top"),
    }
    assert worked("temperature_bias_model", **tables) == [
        (jan_date(12), "Pass", jan_timestamp(13), 10.0, 21.0, 1.0, 2.0, 10),
        (jan_date(12), "Top", jan_timestamp(13), 10.0, 10.0, 0.0, 1.0, 9),
    ]


def test_bust_alert_requires_error_above_five_degrees_and_uses_latest_sample(worked):
    values = [(2, 9.0), (3, 9.0), (4, 5.1), (2, 0.1), (3, -7.0), (5, 0.0)]
    samples = [
        sample(1, TEMP_LAYER, jan_timestamp(day), value) for day, value in values
    ]
    rows = [make_observation(jan_timestamp(day), temp=0.1) for day in range(2, 8)]
    actual = worked(
        "stream_forecast_busts",
        forecast_samples=samples,
        observations=rows,
        **PASS_STATION_TABLES,
    )
    assert actual == [(jan_date(1), "Pass", jan_timestamp(3), -7.0, 0.1, -7.1)]


def test_newer_streamed_run_fully_replaces_older_run(worked):
    values = [
        (1, jan_timestamp(3), 9.0),
        (2, jan_timestamp(2), 1.0),
        (2, jan_timestamp(2, "06:00"), 2.0),
        (2, jan_timestamp(2), 4.0),
        (1, jan_timestamp(4), 9.0),
    ]
    tables = {
        "model_layers": catalogue({"rain": "total"}),
        "forecast_stations": make_station_locations("Pass"),
    }
    samples = [sample(run_day, "rain", time, value) for run_day, time, value in values]
    actual = worked("stream_daily_forecast", forecast_samples=samples, **tables)
    assert actual == [
        ("Pass", "rain", "total", jan_date(day), jan_date(2), {2: 6.0}.get(day), None)
        for day in range(2, 18)
    ]


def pull(start, end, status=200, body="[]"):
    return {
        "station_id": "a",
        "start_time": jan_timestamp(20, start),
        "end_time": jan_timestamp(20, end),
        "status": status,
        "body": body,
    }


def test_backfill_plan_merges_adjacent_intervals_and_splits_long_gaps(worked):
    responses = [pull("01:00", "03:00"), pull("03:00", "12:30")]
    responses += [pull("12:00", "15:00", status=401), pull("14:00", "17:00", body="[")]
    assert worked(
        "telemetry_backfill_plan",
        telemetry_responses=responses,
        telemetry_stations=[("a", 7), ("a", 7)],
    ) == [
        ("a", jan_timestamp(20, "12:30"), jan_timestamp(20, "14:30"), 7),
        ("a", jan_timestamp(20, "14:30"), jan_timestamp(20, "16:30"), 7),
        ("a", jan_timestamp(20, "16:30"), jan_timestamp(20, "17:00"), 7),
    ]


def test_previous_value_skips_records_with_same_timestamp(worked):
    records = [("01", 1), ("02", 2), ("02", 3), ("00", 4), ("03", None)]
    bodies = [
        [{"sensor": "wind", "time": f"2025-01-20T{hour}:00:00", "value": value}]
        for hour, value in records
    ]
    responses = [pull("00:00", "04:00", body=json.dumps(body)) for body in bodies]
    actual = worked(
        "stream_telemetry_latest",
        telemetry_responses=responses,
        telemetry_stations=[("a", 7)],
    )
    assert actual == [
        ("a", "wind", jan_timestamp(20, "02:00"), 3.0, jan_timestamp(20, "01:00"), 1.0)
    ]


def make_wind_readings(*readings):
    return [
        {"station_id": "a", "sensor": "wind", "record_time": time, "value": value}
        for time, value in readings
    ]


def test_sliding_windows_drop_duplicates_but_count_revised_readings(worked):
    records = make_wind_readings(
        (jan_timestamp(20, "02:00"), 1.0),
        (jan_timestamp(20, "02:30"), 8.0),
        (jan_timestamp(20, "02:00"), 1.0),
        (jan_timestamp(20, "02:00"), 3.0),
    )
    assert worked(
        "stream_look_back", telemetry_records=records, telemetry_stations=[("a", 7)]
    ) == [
        (
            "a",
            "wind",
            jan_timestamp(20, "00:30"),
            jan_timestamp(20, "02:30"),
            2,
            1.0,
            3.0,
            2.0,
        ),
        (
            "a",
            "wind",
            jan_timestamp(20, "01:00"),
            jan_timestamp(20, "03:00"),
            3,
            1.0,
            8.0,
            4.0,
        ),
        (
            "a",
            "wind",
            jan_timestamp(20, "01:30"),
            jan_timestamp(20, "03:30"),
            3,
            1.0,
            8.0,
            4.0,
        ),
        (
            "a",
            "wind",
            jan_timestamp(20, "02:00"),
            jan_timestamp(20, "04:00"),
            3,
            1.0,
            8.0,
            4.0,
        ),
        (
            "a",
            "wind",
            jan_timestamp(20, "02:30"),
            jan_timestamp(20, "04:30"),
            1,
            8.0,
            8.0,
            8.0,
        ),
    ]


def test_late_record_merges_two_sessions_across_midnight(worked):
    times = [
        jan_timestamp(19, "23:40"),
        jan_timestamp(20, "00:20"),
        jan_timestamp(20, "00:40:01"),
        jan_timestamp(20, "00:00"),
        jan_timestamp(20, "00:00"),
    ]
    assert worked(
        "stream_telemetry_sessions",
        telemetry_records=make_wind_readings(*((time, None) for time in times)),
    ) == [
        ("a", jan_timestamp(19, "23:40"), jan_timestamp(20, "00:20"), 4),
        ("a", jan_timestamp(20, "00:40:01"), jan_timestamp(20, "00:40:01"), 1),
    ]
