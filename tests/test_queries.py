"""Compare each built-in query with its reference SQL statement and check its physical plan."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from ridgecast.plans.index import QUERIES
from ridgecast.plans.sql import build_statement, list_statement_names
from ridgecast.sources.workspace import materialise
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
# Streaming queries are tested on the edge-case (`awkward`) tables separately.
# Those tables have no elevations and no stations whose readings agree.
EDGE_CASE_EXCLUSIONS = ("stream", "freezing_level", "temperature_infill")
CASES = [("recorded", name) for name in QUERIES_WITH_SQL]
CASES += [
    ("awkward", name)
    for name in QUERIES_WITH_SQL
    if not name.startswith(EDGE_CASE_EXCLUSIONS)
]
UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition"
)


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def query_runs(request, spark, recorded, awkward):
    """Map each selected test case to a future of its physical plans, actual rows and expected rows.

    Small queries spend most of their time waiting, so they run concurrently.
    Plans are captured for the result and every intermediate table write, except within streaming micro-batches.
    Automatic broadcast joins are disabled for the edge-case tables to simulate lookup tables too large to broadcast.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    setups = {
        "recorded": (spark.newSession(), recorded),
        "awkward": (no_broadcast_session, awkward),
    }

    original_write = DataFrameWriter.parquet
    captured_plans = ContextVar("plans")

    def capture_plan_and_write(writer, *args, **kwargs):
        plan = get_physical_plan(writer._df)
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
        captured_plans.get([]).append(plan)
        original_write(writer, *args, **kwargs)

    def run_case(tables, name):
        session, data_dir = setups[tables]
        captured_plans.set([])
        result_df = QUERIES[name](session, data_dir)
        return (
            "".join([get_physical_plan(result_df), *captured_plans.get()]),
            result_df.toArrow(),
            run_sql(build_statement(name), data_dir),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "query_runs" in item.fixturenames
    ]
    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        pool = ThreadPoolExecutor(4)
        yield {
            (case["tables"], case["name"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(query_runs, tables, name):
    plan, actual, expected = query_runs[tables, name].result()
    assert expected.num_rows
    assert_same_rows(actual, expected)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert tables == "recorded" or "Broadcast" not in plan


def test_daily_forecast_scans_samples_once(spark, recorded):
    assert (
        get_physical_plan(QUERIES["daily_forecast"](spark, recorded)).count(
            "forecast_samples.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("snowfall_ranking", r"PushedFilters: .*EqualTo\(layer,det\.snow\)"),
        ("telemetry_look_back", r"PushedFilters: .*LessThan\(record_time"),
        ("fetch_audit", r"ReadSchema: .*seconds:double,status:int>"),
        (
            "wind_polar_points",
            r"ReadSchema: .*time_text:string,wind_speed:double,wind_dir:double>",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, recorded, name, expected):
    assert re.search(expected, get_physical_plan(QUERIES[name](spark, recorded)))


def test_backfill_scans_responses_once_with_predicate_pushdown(spark, recorded):
    with patch(
        "ridgecast.operators.telemetry.materialise", wraps=materialise
    ) as materialise_spy:
        assert "telemetry_responses" not in get_physical_plan(
            QUERIES["telemetry_backfill_plan"](spark, recorded)
        )
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*status.*",
        get_physical_plan(materialise_spy.call_args.args[0]),
    )
    assert re.search(
        r"EqualTo\(status,200\).*LessThan\(start_time.*GreaterThan\(end_time",
        pushed_filters,
    )


def test_json_field_counts_match_field_profile(spark, recorded):
    counts_df = (
        QUERIES["json_records"](spark, recorded)
        .groupBy("agency_id", "field", "json_type")
        .count()
    )
    profile_sql = f"SELECT agency_id, field, json_type, records AS count FROM ({build_statement('telemetry_field_profile')})"
    assert_same_rows(counts_df.toArrow(), run_sql(profile_sql, recorded))


@pytest.mark.parametrize("folder", ["recorded", "awkward"])
def test_full_records_match_telemetry_download(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(build_statement("telemetry_download"), data_dir)
    full_records_df = QUERIES["telemetry_full_records"](
        spark, data_dir
    ).withColumnRenamed("time", "record_time")
    assert_same_rows(full_records_df.select(expected.column_names).toArrow(), expected)
