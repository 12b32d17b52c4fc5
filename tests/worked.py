"""Helpers that build small synthetic tables for tests with hand-computed expected results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from ridgecast.plans.index import QUERIES
from ridgecast.schemas import TABLE_SCHEMAS
from tests.support import create_arrow_table, at, collect_sorted

_AUTO_INCREMENT_COLUMNS = {
    "line_no",
    "doc_id",
    "response_id",
    "sample_id",
    "ingest_seq",
    "request_id",
    "record_id",
}


def answer(
    spark: SparkSession, folder: Path, query: str, **tables: Iterable[Mapping | tuple]
) -> list[tuple]:
    """Run the query on the given tables and return sorted rows, with floats rounded to nine decimal places.

    Auto-increment ID columns default to each input row's 1-based position.
    """
    for table, rows in tables.items():
        first_column = TABLE_SCHEMAS[table].split()[0]
        rows_with_ids = [
            {first_column: n} | row if first_column in _AUTO_INCREMENT_COLUMNS else row
            for n, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            create_arrow_table(table, rows_with_ids), folder / f"{table}.parquet"
        )
    result_rows = collect_sorted(QUERIES[query](spark, str(folder)))
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in result_rows
    ]


def jan_timestamp(day: int, time_of_day: str = "00:00") -> datetime:
    """Return a timestamp in January 2025."""
    return at(f"2025-01-{day:02d} {time_of_day}")


def jan_date(day: int) -> date:
    return jan_timestamp(day).date()


def make_observation(
    obs_time: datetime, station_id: str | None = "1", **readings: object
) -> dict:
    """Build a raw observation row."""
    return {
        "station_number": station_id,
        "date_text": f"{obs_time:%m/%d/%Y}",
        "time_text": f"{obs_time:%H:%M}",
    } | readings


def make_station_meta(*names: str, **flags: bool) -> list[dict]:
    """Build station metadata rows, numbering the stations from 1."""
    return [
        {"station_number": str(station_id), "name": name} | flags
        for station_id, name in enumerate(names, start=1)
    ]


def make_station_locations(*names: str) -> list[dict]:
    """Build forecast station rows spaced 0.1 degrees of longitude apart."""
    return [
        {"name": name, "x": n / 10, "y": 50.0, "wind_in": "in", "wind_out": "out"}
        for n, name in enumerate(names)
    ]


def request(
    run_day: int,
    layer: str,
    valid_time: datetime,
    station: str = "Pass",
    **extra_fields: object,
) -> dict:
    return {
        "run_date": jan_date(run_day),
        "station": station,
        "layer": layer,
        "valid_time": valid_time,
    } | extra_fields


def sample(
    run_day: int,
    layer: str,
    valid_time: datetime,
    value: float | None,
    station: str = "Pass",
) -> dict:
    return request(run_day, layer, valid_time, station, value=value)


def catalogue(rules: Mapping[str, str | None]) -> list[tuple]:
    return [
        (layer, ordinal, layer, rule)
        for ordinal, (layer, rule) in enumerate(rules.items())
    ]


def listing(run_day: int, *layers: str) -> dict:
    """Build a capabilities document row listing the layers at 00:00, 03:00 and 06:00 on the run date."""
    time_dimension = f'<Dimension name="time">{jan_date(run_day)}T00:00:00Z/{jan_date(run_day)}T06:00:00Z/PT3H</Dimension>'
    body = "".join(
        f"<Layer><Name>{layer}</Name>{time_dimension}</Layer>" for layer in layers
    )
    return {"run_date": jan_date(run_day), "body": f"<Root>{body}</Root>"}
