"""Test request planning from service listings and the station list, and value extraction from responses."""

from __future__ import annotations

from datetime import date, datetime
from urllib.parse import parse_qsl

import pytest
from pyspark.sql.functions import lit, struct

from ridgecast.catalogue import Catalogue
from ridgecast.jobs.forecast import load_listings, load_stations
from ridgecast.operators.forecast.listings import (
    parse_layer_extents,
    parse_listings,
    resolve_time_axes,
)
from ridgecast.operators.forecast.replies import extract_values, finalize_requests
from ridgecast.plans.defaults import RUN_DATE
from ridgecast.plans.fetching import request_plan
from ridgecast.plans.sql import build_statement
from ridgecast.sources.stored_table import StoredTable
from tests.support import assert_same_rows, create_df, collect_sorted, run_sql

RUN = date(2025, 3, 9)


def create_capability_docs_df(spark, *bodies):
    return create_df(
        spark,
        "capability_docs",
        [(doc_id, RUN, None, body) for doc_id, body in enumerate(bodies)],
    )


def layer(name, extent):
    return (
        f'<Layer><Name>{name}</Name><Dimension name="time">{extent}</Dimension></Layer>'
    )


def test_layer_requires_its_own_name_and_time_dimension(spark):
    body = """<?xml version="1.0" encoding="ISO-8859-1"?>
        <w:Root xmlns:w="urn:made-up"><w:Layer>
            <w:Layer><w:Style><w:Name>style</w:Name></w:Style><w:Dimension name="time">nameless</w:Dimension></w:Layer>
            <w:Layer><w:Name>crête &amp; col</w:Name><w:Dimension name="time">inner</w:Dimension></w:Layer>
            <!-- <w:Layer><w:Name>gone</w:Name><w:Dimension name="time">x</w:Dimension></w:Layer> -->
            <w:Layer><w:Name>untimed</w:Name><w:Dimension name="elevation">800</w:Dimension></w:Layer>
            <w:Layer><w:Name>blank</w:Name><w:Dimension name="time"/></w:Layer>
            <w:Dimension name="time"> <![CDATA[outer]]> , second </w:Dimension><w:Name> crête &amp; col </w:Name>
        </w:Layer></w:Root>"""
    extents_df = parse_layer_extents(
        parse_listings(create_capability_docs_df(spark, body, layer("root", "x")))
    )
    assert collect_sorted(extents_df, "layer", "extent") == [
        ("blank", ""),
        ("crête & col", "outer"),
        ("root", "x"),
    ]


def test_parses_period_and_step_count_from_extents(spark):
    start = "2025-03-09T00:00:00Z"
    valid = {
        f"{start}/2025-03-09T06:00:00Z/PT3H": (180, 3),
        f"{start}/2025-03-09T06:00:01Z/PT3H": (180, 4),
        f"{start}/{start}/P1D": (1440, 1),
        f"{start}/2025-03-01T00:00:00Z/PT30M": (30, 1),
        f"{start}/2025-03-11T00:00:00Z/P1DT1H30M": (1530, 3),
    }
    periods = [
        "PT0H",
        "P1M",
        "PT90S",
        "PT1.5H",
        "P",
        "P1DT",
        "-PT1H",
        "PT1H/",
        "P99999999999999999999D",
    ]
    invalid = [f"{start}/{start}/{period}" for period in periods] + [
        "",
        start,
        f"{start}/2025-02-30T00:00:00Z/PT1H",
    ]
    expected = valid | dict.fromkeys(invalid, (None, None))
    body = (
        f"<Root>{''.join(layer(i, extent) for i, extent in enumerate(expected))}</Root>"
    )
    actual = parse_layer_extents(
        parse_listings(create_capability_docs_df(spark, body))
    ).collect()
    assert {row.extent: (row.step_minutes, row.steps) for row in actual} == expected
    assert all((row.start_time is None) == (row.steps is None) for row in actual)


def test_run_uses_latest_valid_listing_and_reports_invalid_listings(
    spark, tmp_path, caplog
):
    extent = "2025-03-09T00:00:00Z/2025-03-09T06:00:00Z/PT3H"
    latest_body = f"<Root>{layer('good', extent)}{layer('bad', 'x')}</Root>"
    docs_df = create_capability_docs_df(
        spark, layer("old", extent), latest_body, latest_body[:-1], None, "<Error/>"
    )
    listings_df = load_listings(docs_df, str(tmp_path))
    axes_df = resolve_time_axes(
        listings_df,
        Catalogue(()).with_rules(dict.fromkeys(["old", "good", "bad"], "mean")),
        [RUN],
    )
    assert collect_sorted(axes_df, "layer", "reason") == [
        ("bad", "invalid_extent"),
        ("good", None),
        ("old", "not_listed"),
    ]
    problems = [
        problem and problem.split(":")[0]
        for _, problem in collect_sorted(listings_df, "doc_id", "problem")
    ]
    assert problems == [None, None, "ill_formed", "no_body", "no_timed_layers"]
    assert "listings cannot be read" in caplog.text


def test_load_stations_records_rejection_reasons(spark, tmp_path, caplog):
    lines = [
        "\ufeffname,x,y,wind_in,wind_out",
        "Pass,1,2,N,S",
        ",3,4,N,S",
        '"Col, ""B"" ",five,6,,',
        "Pass,180,-90,E,",
    ]
    (tmp_path / "stations.csv").write_text("\r\n".join(lines), encoding="utf-8")
    assert collect_sorted(
        load_stations(spark, str(tmp_path / "stations.csv"), str(tmp_path))
    ) == [
        ('Col, "B" ', None, 6, None, None, False, None, None, None, None),
        ("Pass", 180, -90, "E", None, True, 179.75, -90.25, 180.25, -89.75),
    ]
    validation_df = (
        StoredTable(spark, str(tmp_path / "station_lines"))
        .read()
        .select("line_no.line", "reason")
    )
    assert collect_sorted(validation_df) == [
        (1, "superseded"),
        (2, "no_name"),
        (3, "bad_coordinates"),
        (4, None),
    ]
    assert "station lines give no forecast" in caplog.text


def test_load_stations_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "stations.csv").write_text("name,y,x,wind_in,wind_out\nPass,1,2,N,S\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_stations(spark, str(tmp_path / "stations.csv"), str(tmp_path))


def test_every_planned_request_has_complete_query_string(spark, recorded):
    plan = request_plan(spark, recorded).toArrow()
    expected_sql = f"SELECT * EXCLUDE (run_date) FROM ({build_statement('planned_requests')}) WHERE run_date = '{RUN_DATE}'"
    assert_same_rows(
        plan.select(["station", "layer", "valid_time"]), run_sql(expected_sql, recorded)
    )
    for request in plan.to_pylist():
        query = dict(parse_qsl(request["query"]))
        bbox = [float(bound) for bound in query.pop("BBOX").split(",")]
        assert bbox == [
            request[bound] for bound in ("min_y", "min_x", "max_y", "max_x")
        ]
        assert (
            query.pop("TIME")
            == request["time_text"]
            == request["valid_time"].isoformat() + "Z"
        )
        assert query.pop("LAYERS") == query.pop("QUERY_LAYERS") == request["layer"]
        assert query == dict(
            parse_qsl(
                "SERVICE=WMS&VERSION=1.3.0&REQUEST=GetFeatureInfo&CRS=EPSG:4326&WIDTH=100&HEIGHT=100"
                "&FORMAT=image/jpeg&INFO_FORMAT=text/plain&I=50&J=50&FEATURE_COUNT=1"
            )
        )


def test_extract_values_returns_value_or_failure_reason(spark):
    # Synthetic responses, some deliberately malformed.
    expected = {
        (200, b"x = '1'\n  value_0 = '-12.5'\n"): ("ok", -12.5),
        (200, b'value_0="1.2e-05" \r\n'): ("ok", 1.2e-05),
        (200, b"value_0 = 3\nvalue_01 = 4"): ("ok", 3),
        (200, b"Value_0 = 1\nsee value_0 = 2\rvalue_0 = 3"): ("absent", None),
        (200, b"value_0 = 1\nvalue_0 = x"): ("ambiguous", None),
        (200, b"value_0 =\n5"): ("bad_number", None),
        (200, b"value_0 = '1\""): ("bad_number", None),
        (200, b"value_0 = 1e999"): ("bad_number", None),
        (200, b"value_0 = 1\n\xff"): ("undecodable", None),
        (200, None): ("failed", None),
        (500, b"value_0 = 1"): ("failed", None),
        (None, b"value_0 = 1"): ("failed", None),
    }
    actual_df = extract_values(
        create_df(spark, "status int, body binary", expected)
    ).select(struct("outcome", "value"))
    assert [row[0] for row in actual_df.collect()] == list(expected.values())


@pytest.mark.parametrize("unreadable", [None, 0.0])
def test_only_failed_requests_nullify_their_series(spark, unreadable):
    responses = [
        ("whole", 200, b"value_0 = 1"),
        ("whole", 200, b""),
        ("void", 200, b"value_0 = 1"),
        ("void", 500, b""),
    ]
    rows = [
        {
            "run_date": RUN,
            "layer": name,
            "valid_time": datetime(2025, 3, 9, hour),
            "status": status,
            "body": body,
        }
        for hour, (name, status, body) in enumerate(responses)
    ]
    finalized_df = finalize_requests(
        create_df(spark, "point_responses", rows).withColumn("attempt", lit(1)),
        unreadable,
    )
    assert [
        value for _, value in collect_sorted(finalized_df, "valid_time", "value")
    ] == [1, unreadable, None, None]
