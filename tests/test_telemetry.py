"""Tests for the telemetry job against a fake service, and for the response formats it accepts."""

from __future__ import annotations

import io
import json
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.request import HTTPRedirectHandler

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, input_file_name, lit

from ridgecast.functions.times import timestamp_ntz_lit
from ridgecast.jobs.telemetry import (
    TelemetryReadings,
    download,
    download_full,
    run_full_telemetry,
    run_telemetry,
)
from ridgecast.operators.telemetry import (
    parse_responses,
    explode_record_fields,
    get_rejected_pulls,
    reply_records,
)
from ridgecast.sources import http
from ridgecast.sources.http import HttpClient
from ridgecast.sources.stored_table import StoredTable
from ridgecast.sources.telemetry_service import (
    LiveTelemetryService,
    RecordedTelemetryService,
)
from tests.fake_services import fake_telemetry_server
from tests.support import at, create_df, collect_sorted

# Dummy token for tests, not a real credential.
TOKEN = "made-up-token"
SERVICE = LiveTelemetryService(
    "https://telemetry.invalid/v1/", HttpClient(transport=fake_telemetry_server)
)


def parse_response_bodies(spark, bodies):
    rows = [
        {"request_id": request_id, "status": 200, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    return parse_responses(create_df(spark, "telemetry_responses", rows))


def test_each_station_is_fetched_once_and_failures_are_quarantined(spark, tmp_path):
    stations_df = create_df(
        spark,
        "telemetry_stations",
        [("a&b", 7), ("a&b", 7), ("locked", 7), ("lost", 7), ("mute", 8)],
    )
    records_df = run_telemetry(
        stations_df,
        at("2025-03-09 03:00"),
        SERVICE,
        str(tmp_path),
        look_back_minutes=30,
    )
    assert collect_sorted(records_df, "station_id", "record_time", "sensor") == [
        (
            "a&b",
            at("2025-03-09 02:30"),
            "/v1/agencies/7/records until 2025-03-09T03:00:00",
        )
    ]
    assert collect_sorted(
        StoredTable(spark, f"{tmp_path}/rejected").read(),
        "station_id",
        "status",
        "reason",
        "body",
    ) == [
        ("locked", 401, "refused", '{"error": "Unauthorized"}'),
        ("lost", None, "no_reply", None),
        ("mute", None, "no_reply", None),
    ]


def get_max_records_per_task(spark, output_dir, monkeypatch, job):
    """Return the most records any task writes, given 2,000 from one station and a target of ten responses per task."""
    # Synthetic test data.
    body = json.dumps(
        [{"time": "2025-01-20T04:15:00", "sensor": "battery", "value": 12.5}] * 5
    )
    request = {
        "station_id": "busy",
        "start_time": at("2025-01-20 03:00"),
        "end_time": at("2025-01-20 05:00"),
    }
    responses = [
        request | {"request_id": request_id, "status": 200, "body": body}
        for request_id in range(400)
    ]
    service = RecordedTelemetryService(
        create_df(spark, "telemetry_responses", responses)
    )
    monkeypatch.setattr(
        "ridgecast.operators.telemetry._BODY_BYTES_PER_TASK",
        10 * len(body),
        raising=False,
    )
    records_df = job(
        create_df(spark, "telemetry_responses", [request]), service, str(output_dir)
    )
    assert collect_sorted(records_df, "request_id", "position") == [
        (n, position) for n in range(400) for position in range(1, 6)
    ]
    return max(
        row["count"] for row in records_df.groupBy(input_file_name()).count().collect()
    )


def test_download_partitions_single_day_by_response_size(spark, tmp_path, monkeypatch):
    assert get_max_records_per_task(spark, tmp_path, monkeypatch, download) <= 100


def test_download_full_partitions_by_response_size(spark, tmp_path, monkeypatch):
    assert get_max_records_per_task(spark, tmp_path, monkeypatch, download_full) <= 100


def test_run_without_data_is_logged(spark, tmp_path, caplog):
    run_telemetry(
        create_df(spark, "telemetry_stations", [("locked", 7)]),
        at("2025-01-01"),
        SERVICE,
        str(tmp_path),
    )
    assert "brought no data" in caplog.text


def test_token_is_read_from_executor_environment(spark, monkeypatch):
    def auth_transport(url, headers, timeout):
        return (200 if headers == {"Authorization": f"Bearer {TOKEN}"} else 401), b""

    client = HttpClient(token_variable="MADE_UP_TOKEN", transport=auth_transport)
    with pytest.raises(PythonException, match="set MADE_UP_TOKEN"):
        client.get(spark.range(1), lit("https://telemetry.invalid")).collect()
    monkeypatch.setitem(spark.sparkContext.environment, "MADE_UP_TOKEN", TOKEN)
    response = client.get(spark.range(1), lit("https://telemetry.invalid")).first()
    assert response.status == 200
    assert TOKEN not in str(response)


def test_max_calls_limits_number_of_request_tasks(spark):
    client = HttpClient(
        max_calls=3, transport=lambda *_: (TaskContext.get().partitionId(), b"")
    )
    responses_df = client.get(spark.range(0, 200, 1, 8), col("id").cast("string"))
    assert {row.status for row in responses_df.collect()} == {0, 1, 2}


def test_http_error_is_returned_as_response_and_redirect_drops_token(monkeypatch):
    def rate_limited_urlopen(request, timeout):
        redirected = HTTPRedirectHandler().redirect_request(
            request, None, 302, "", {}, "https://elsewhere.invalid"
        )
        assert request.has_header("Authorization") and not redirected.has_header(
            "Authorization"
        )
        assert timeout == 5
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"wait")
        )

    monkeypatch.setattr(http, "urlopen", rate_limited_urlopen)
    assert http.http_get("https://telemetry.invalid", {"Authorization": TOKEN}, 5) == (
        429,
        b"wait",
    )


def test_connection_is_reused_and_reopened_after_server_closes_it(monkeypatch):
    paths_by_connection = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.paths = []
            paths_by_connection.append(self.paths)

        def request(self, method, path, headers):
            if len(self.paths) == 2:
                raise ConnectionResetError
            self.paths.append(path)

        def getresponse(self):
            return SimpleNamespace(
                status=302 if "moved" in self.paths[-1] else 200, read=lambda: b"here"
            )

    monkeypatch.setitem(http._CONNECTION_CLASSES, "https", FakeConnection)
    monkeypatch.setattr(http, "getproxies", dict)
    monkeypatch.setattr(http, "http_get", lambda *_: (200, b"there"))
    transport = HttpClient().transport
    bodies = [
        transport(f"https://telemetry.invalid/{path}", {}, 5)[1]
        for path in ("a?x=1", "b", "c", "moved")
    ]
    assert bodies == [b"here", b"here", b"here", b"there"]
    assert paths_by_connection == [["/a?x=1", "/b"], ["/c", "/moved"]]


def test_parsing_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    original_conf = session.conf.getAll
    parse_response_bodies(session, ["[]"]).count()
    assert session.conf.getAll == original_conf


def extract_records(spark, output_dir, body, schema=None):
    service = LiveTelemetryService(
        "https://telemetry.invalid",
        HttpClient(transport=lambda *_: (200, body.encode())),
    )
    stations_df = create_df(spark, "telemetry_stations", [("a", 1)])
    records_df = run_full_telemetry(
        stations_df, at("2025-01-20"), service, str(output_dir), schema
    )
    return records_df.drop("request_id", "station_id", "end_time").orderBy("position")


def test_explicit_schema_is_applied_to_each_field_independently(spark, tmp_path):
    body = """[
        {"At": "2025-01-20T04:15:00", "ok": true, "tags": ["a", 7, null], "link": {"n": 3, "via": "radio"}},
        {"at": "2025-01-20T04:15:00", "ok": "true", "tags": "a", "link": {"n": 3.0, "via": 7}, "gone": null},
        {"At": "noon", "ok": 1, "ok": false, "tags": [], "link": [1], "é": {}},
        {"link": {"n": 9223372036854775808}, "tags": null}
    ]"""
    schema = "At timestamp_ntz, ok boolean, tags array<string>, link struct<n bigint, via string>"
    assert extract_records(spark, tmp_path, body, schema).collect() == [
        (1, at("2025-01-20 04:15"), True, ["a", None, None], (3, "radio"), []),
        (2, None, None, None, (None, None), ["at", "ok", "tags"]),
        (3, None, False, [], None, ["At", "link", "é"]),
        (4, None, None, None, (None, None), []),
    ]
    with pytest.raises(ValueError, match="already has the member ok:boolean"):
        extract_records(spark, tmp_path, body, "ok string")


def test_inferred_schema_adds_new_fields_and_keeps_existing_columns(spark, tmp_path):
    assert extract_records(spark, tmp_path, "[{}]").collect() == [(1, [])]
    first_df = extract_records(
        spark,
        tmp_path,
        '{"t.air": [1, 2, "x"], "T.air": [true, null, null], "position": [7, 8, 9]}',
    )
    assert first_df.columns == ["position", "T.air", "position_2", "t.air_2", "unread"]
    assert first_df.collect() == [
        (1, True, 7, 1, []),
        (2, None, 8, 2, []),
        (3, None, 9, None, ["t.air"]),
    ]
    (later_row,) = extract_records(
        spark, tmp_path, '[{"t.air": 3, "gps": {"fix": [1]}}]'
    ).collect()
    assert (later_row["t.air_2"], later_row.gps.toPython()) == (3, {"fix": [1]})
    stored_df = StoredTable(spark, f"{tmp_path}/full_records").read()
    assert collect_sorted(stored_df, "`t.air_2`") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_response_body_is_accepted_or_rejected_as_a_whole(spark):
    empty_bodies = ["[]", "{}", '{"time": [], "value": []}']
    malformed_bodies = [
        "[{}, 1]",
        "[null]",
        "[[]]",
        '{"a": [1], "b": []}',
        '{"a": null}',
        '{"a": "[1]"}',
    ]
    malformed_bodies += ['"[]"', "null", "[{}] x", None]
    parsed_df = parse_response_bodies(
        spark, [*empty_bodies, *malformed_bodies, "[{}]", '{"other": [null, {}]}']
    )
    reasons = [
        reason
        for _, reason in collect_sorted(
            get_rejected_pulls(parsed_df), "request_id", "reason"
        )
    ]
    assert reasons == ["empty"] * len(empty_bodies) + ["bad_body"] * len(
        malformed_bodies
    )
    records = collect_sorted(
        reply_records(parsed_df), "request_id", "position", "value"
    )
    assert records == [(13, 1, None), (14, 1, None), (14, 2, None)]


def test_fields_keep_json_type_and_duplicate_keys_use_last_value(spark):
    body = '[{"value": 1, "value": "3.5", "Value": 2, "sensor": null, "link": {"a": 1, "a": [true]}}]'
    parsed_df = parse_response_bodies(spark, [body])
    assert collect_sorted(
        explode_record_fields(parsed_df), "field", "json_type", "value"
    ) == [
        ("Value", "number", "2"),
        ("link", "object", '{"a":[true]}'),
        ("sensor", "null", None),
        ("value", "string", "3.5"),
    ]
    assert collect_sorted(reply_records(parsed_df), "sensor", "value") == [(None, None)]


def test_upsert_keeps_latest_non_null_reading_regardless_of_load_order(spark, tmp_path):
    noon = at("2025-01-20 12:00")

    def make_records(*rows):
        versions_df = create_df(
            spark, "request_id bigint, position int, sensor string, value double", rows
        )
        return versions_df.withColumns(
            {"station_id": lit("a"), "record_time": timestamp_ntz_lit(noon)}
        )

    newer_df = make_records(
        (3, 1, "wind", None), (2, 2, "wind", 5.0), (2, 3, None, 1.0)
    )
    older_df = make_records((1, 1, "wind", 9.0), (2, 1, "wind", 8.0))
    readings = TelemetryReadings(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, newer_df):
        readings.upsert(batch_df)
    assert collect_sorted(readings.read()) == [("a", "wind", noon, 5.0, 2, 1)]
    assert collect_sorted(readings.set_aside(), "request_id", "position") == [(2, 3)]
