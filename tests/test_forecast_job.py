"""Tests for the forecast job against a fake map service."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from ridgecast.catalogue import Catalogue, Layer
from ridgecast.jobs.fetch import RetryPolicy, fetch
from ridgecast.jobs.forecast import ReportStyle, refresh_reports, run_forecast
from ridgecast.jobs.newest_forecast import LatestForecastTable
from ridgecast.operators.forecast.daily import DailyRules
from ridgecast.plans.fetching import fetch_resume
from ridgecast.sources.http import HttpClient
from ridgecast.sources.map_service import LiveMapService, InvalidCapabilitiesError
from ridgecast.sources.stored_table import StoredTable
from tests.fake_services import FakeMapServer
from tests.support import at, create_df, collect_sorted

RUN_DATE = date(2025, 3, 9)
CATALOGUE = Catalogue(
    (
        Layer("temp", "Air, °C", "min_max"),
        Layer("rain", "Rain", "total"),
        Layer("odds", "Odds", "snapshot"),
    )
)
THREE_DAY_RULES = DailyRules(horizon_days=3)
SOUTH_REPORT_PREFIX = 'South,2025-03-09,2025-03-10,2025-03-11\n"Air, °C Min",50.0,50.0,\n"Air, °C Max",62.0,50.0,\n'
NORTH_REPORT_PREFIX = 'North/2,2025-03-09,2025-03-10,2025-03-11\n"Air, °C Min",60.0,60.0,\n"Air, °C Max",72.0,60.0,\n'
EXPECTED_REPORTS = [
    NORTH_REPORT_PREFIX + "Rain Total,,,\nOdds,60.0,,\n",
    SOUTH_REPORT_PREFIX + "Rain Total,112.0,50.0,\nOdds,50.0,,\n",
]


@dataclass
class FailingMapService:
    """Map service wrapper that raises ``InterruptedError`` after a given number of request batches."""

    service: LiveMapService
    batches: int

    def listings(self, spark, run_date):
        return self.service.listings(spark, run_date)

    def send(self, requests_df, share):
        if not self.batches:
            raise InterruptedError
        self.batches -= 1
        return self.service.send(requests_df, share)


@pytest.fixture
def server(tmp_path):
    return FakeMapServer(tmp_path / "calls.log")


@pytest.fixture
def service(server):
    return LiveMapService(
        "https://maps.invalid/wms",
        HttpClient(max_calls=2, timeout_seconds=7, transport=server),
    )


@pytest.fixture
def run(spark, tmp_path, service):
    stations_path = tmp_path / "stations.csv"
    stations_path.write_text(
        "name,x,y,wind_in,wind_out\nSouth,-128,50,E,W\nNorth/2,-135,60,SW,NE\nLost,0,99,E,W\n"
    )
    defaults = {
        "catalogue": CATALOGUE,
        "service": service,
        "style": ReportStyle(daily=THREE_DAY_RULES),
        "policy": RetryPolicy(pause_seconds=0),
    }
    return lambda **overrides: run_forecast(
        spark,
        RUN_DATE,
        str(stations_path),
        output_folder=str(tmp_path),
        **defaults | overrides,
    )


def read_report_texts(report_dir):
    return sorted(
        file.read_text(encoding="utf-8") for file in Path(report_dir).glob("*.csv")
    )


def test_failed_request_is_retried_and_leaves_only_its_layer_empty(
    spark, run, server, tmp_path, caplog
):
    assert (
        read_report_texts(
            run(
                catalogue=Catalogue(
                    (*CATALOGUE.layers, Layer("absent", "Absent", None))
                )
            )
        )
        == EXPECTED_REPORTS
    )
    assert {
        call: count
        for call, count in server.calls().items()
        if " rain " in call and count > 1
    } == {
        "50 rain 09T12": 2,
        "60 rain 09T12": 3,
    }
    responses_df, audit_df = (
        StoredTable(spark, f"{tmp_path}/runs/{RUN_DATE}/{name}").read()
        for name in ("replies", "fetch_audit")
    )
    assert set(collect_sorted(responses_df, "error")) == {
        (None,),
        ("TimeoutError: no reply in 7 s",),
    }
    unanswered = collect_sorted(
        audit_df.where("unanswered > 0"), "station", "layer", "attempts", "no_reply"
    )
    assert unanswered == [("North/2", "rain", 5, 3)]
    assert "layer absent is left out" in caplog.text
    assert "bad_coordinates" in caplog.text


def test_interrupted_run_resumes_without_duplicate_requests(run, server, service):
    with pytest.raises(InterruptedError):
        run(
            service=FailingMapService(service, batches=1),
            policy=RetryPolicy(pause_seconds=0, wave_size=9),
        )
    assert 0 < server.calls().total() < 18
    assert read_report_texts(run()) == EXPECTED_REPORTS
    assert server.calls().total() == 18 + 6 + 1


def test_unavailable_service_fails_run_before_writing_reports(run, tmp_path):
    unavailable_service = LiveMapService(
        "https://maps.invalid/wms", HttpClient(transport=lambda *_: (503, b""))
    )
    with pytest.raises(ConnectionError, match="no layer listing: 503"):
        run(service=unavailable_service)
    assert not (tmp_path / "reports").exists()


# Synthetic response bodies, each returned with HTTP 200.
@pytest.mark.parametrize(
    ("body", "verdict"),
    [
        (b"<ServiceExceptionReport>busy</ServiceExceptionReport>", "no_layers"),
        (b"<Root><Layer><Name>te", "ill_formed"),
        (
            b'<Layer><Name>temp</Name><Dimension name="time">soon</Dimension></Layer>',
            "no_match",
        ),
    ],
)
def test_invalid_capabilities_trigger_retry_and_leave_reports_unchanged(
    run, tmp_path, body, verdict
):
    report_path = tmp_path / "reports/South.csv"
    request_log = tmp_path / "asked.log"
    report_path.parent.mkdir()
    report_path.write_text("an earlier report")

    def fake_transport(url, *_):
        with request_log.open("a") as log:
            log.write(url.rpartition("=")[2] + "\n")
        return 200, body

    with pytest.raises(InvalidCapabilitiesError, match=verdict):
        run(
            service=LiveMapService(
                "https://maps.invalid", HttpClient(transport=fake_transport)
            ),
            policy=RetryPolicy(2, 0),
        )
    assert request_log.read_text().split() == ["GetCapabilities"] * 2
    assert read_report_texts(report_path.parent) == ["an earlier report"]


def test_fetch_records_errors_as_rows_with_bounded_writes_and_retry_delays(
    spark, recorded, tmp_path, monkeypatch
):
    def failing_transport(*_):
        raise ValueError("made-up malformed redirect")

    pending_pdf = fetch_resume(
        spark, recorded, work_list=str(tmp_path / "work")
    ).toPandas()
    responses_table = StoredTable(spark, str(tmp_path / "replies"))
    delays = []
    monkeypatch.setattr(
        "ridgecast.jobs.fetch.time", SimpleNamespace(sleep=delays.append)
    )
    service = LiveMapService(
        "https://maps.invalid", HttpClient(transport=failing_transport)
    )
    fetch(
        spark.read.parquet(str(tmp_path / "work")),
        service,
        responses_table,
        RetryPolicy(wave_size=10, max_waves=2),
    )

    assert len(pending_pdf) > 1_000
    assert (responses_table.version, delays) == (3 * 2, [5.0, 5.0])
    error_counts = collect_sorted(responses_table.read().groupBy("error").count())
    assert error_counts == [
        ("ValueError: made-up malformed redirect", pending_pdf.attempts_left.sum())
    ]


def test_pruned_report_by_day_fetches_only_required_samples(run, server):
    style = ReportStyle(
        "days",
        "layer",
        {"odds": "snapshot", "temp": "raw_mode"},
        DailyRules(horizon_days=1),
    )
    assert read_report_texts(run(style=style, prune=True)) == [
        'North/2,temp,odds\n2025-03-09,"60.0,72.0",60.0\n',
        'South,temp,odds\n2025-03-09,"50.0,62.0",50.0\n',
    ]
    assert {call.partition(" ")[2] for call in server.calls()} == {
        "temp 09T00",
        "temp 09T12",
        "odds 10T00",
    }


def test_run_overwrites_reports_only_for_its_stations(spark, tmp_path):
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)
    samples = [(first_date, "a", 1.0), (first_date, "A", 2.0), (second_date, "a", 3.0)]
    samples_df = create_df(
        spark,
        "forecast_samples",
        [
            (seq, day, station, "rain", at(str(day)), value)
            for seq, (day, station, value) in enumerate(samples)
        ],
    )
    stations_df = create_df(
        spark, "station string, wind_in string, wind_out string", []
    )
    style = ReportStyle(daily=DailyRules(horizon_days=1))
    for run_date in (first_date, second_date, second_date):
        refresh_reports(
            samples_df,
            run_date,
            CATALOGUE.only(["rain"]),
            stations_df,
            str(tmp_path),
            style,
        )
    assert read_report_texts(tmp_path) == [
        "A,2025-01-01\nRain Total,2.0\n",
        "a,2025-01-02\nRain Total,3.0\n",
    ]


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    old_date = date(2025, 1, 1)
    new_date = date(2025, 1, 2)
    samples = [
        (old_date, "kept", 1.0),
        (new_date, "kept", None),
        (old_date, "replaced", 2.0),
        (new_date, "replaced", 3.0),
    ]
    samples_df = create_df(
        spark,
        "forecast_samples",
        [
            (seq, day, station, "rain", at("2025-01-05"), value)
            for seq, (day, station, value) in enumerate(samples)
        ],
    )
    latest_table = LatestForecastTable(spark, str(tmp_path))
    for run_date in (new_date, old_date, old_date):
        latest_table.apply_run(samples_df, run_date)
    actual = collect_sorted(latest_table.read(), "station", "value", "run_date", "runs")
    assert actual == [("kept", 1.0, old_date, 1), ("replaced", 3.0, new_date, 2)]
