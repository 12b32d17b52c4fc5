"""CLI tests that use fake services instead of the network."""

from __future__ import annotations

from ridgecast import cli
from ridgecast.jobs.telemetry import TelemetryReadings
from ridgecast.schemas import OBSERVATION_HEADERS
from ridgecast.sources.http import HttpClient
from ridgecast.sources.stored_table import StoredTable
from tests.fake_services import FakeMapServer, fake_telemetry_server
from tests.support import at, collect_sorted


def run(command, directory, **csv_files):
    for name, text in csv_files.items():
        (directory / f"{name}.csv").write_text(text)
    cli.main(command.format(directory).split())


def test_forecast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "HttpClient", make_fake_client_class(FakeMapServer(tmp_path / "calls.log"))
    )
    run(
        "forecast --service https://maps.invalid --stations {0}/stations.csv --catalogue {0}/layers.csv --output {0}"
        " --run-date 2025-03-09 --days 1 --labels layer --plain --pause 0",
        tmp_path,
        stations="name,x,y,wind_in,wind_out\nPass,-128,50,E,W",
        layers="layer,ordinal,description,daily_rule\nwind,2,Wind,wind_class\nrain,1,Snow,snow_depth",
    )
    assert (
        tmp_path / "reports/Pass.csv"
    ).read_text() == 'Pass,2025-03-09\nrain_total,112.0\nwind,"50.0,62.0"\n'


def test_telemetry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "HttpClient", make_fake_client_class(fake_telemetry_server)
    )
    command = "telemetry --service https://telemetry.invalid --loggers {0}/loggers.csv --output {0}"
    run(
        command + " --end 2025-01-20T12:00",
        tmp_path,
        loggers="station_id,agency_id\n007,5",
    )
    readings_df = TelemetryReadings(spark, str(tmp_path)).read()
    assert collect_sorted(readings_df, "station_id", "record_time") == [
        ("007", at("2025-01-20 10:00"))
    ]


def test_telemetry_with_record_schema(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli, "HttpClient", make_fake_client_class(fake_telemetry_server)
    )
    command = "telemetry --service https://telemetry.invalid --loggers {0}/loggers.csv --output {0}"
    run(
        command + " --record-schema value:bigint",
        tmp_path,
        loggers="station_id,agency_id\n007,5",
    )
    records_df = StoredTable(spark, f"{tmp_path}/full_records").read()
    assert collect_sorted(records_df, "station_id", "value", "unread") == [
        ("007", 1, ["sensor", "time"])
    ]


def test_uploads_are_audited_ingested_summarised_and_exported(spark, tmp_path, capsys):
    (tmp_path / "uploads").mkdir()
    upload = (
        ",".join(OBSERVATION_HEADERS.values())
        + "\n007,Pass,1/5/2025,7:00,-35.0"
        + "," * 23
        + "\n"
    )
    run("audit-uploads --uploads {0}", tmp_path / "uploads", first=upload)
    assert "|first.csv|ok" in capsys.readouterr().out
    run("watch-uploads --uploads {0}/uploads --archive {0}/archive --once", tmp_path)
    run(
        "observations --uploads {0}/uploads --archive {0}/archive --register {0}/register.csv --lowest-temperature -50"
        " --output {0}/report --export {0}/export",
        tmp_path,
        register="station_number,name,has_temp,has_precip,has_wind,has_snowpack\n007,High Pass,true,,,",
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/report/summary"), "station", "tmax"
    ) == [("High Pass", -35)]
    assert [file.read_text() for file in tmp_path.glob("export/*.csv")] == [upload]


def test_query(spark, recorded, capsys):
    cli.main(["query", "snowfall_ranking", "--data", recorded])
    assert "peak_snow" in capsys.readouterr().out


def make_fake_client_class(transport):
    """Return an ``HttpClient`` subclass that uses the given transport and requires no token."""

    class FakeClient(HttpClient):
        def __init__(self, max_calls, timeout_seconds, token_variable=None):
            super().__init__(max_calls, timeout_seconds, transport=transport)

    return FakeClient
