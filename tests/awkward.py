"""Synthetic test tables. Values come from small sets, so ties, boundary values and duplicate keys are common."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pyarrow.parquet as pq

from ridgecast.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from ridgecast.plans.defaults import (
    BY_DAY_RULES,
    LAST_PULL,
    CUMULATIVE_PRECIP,
    SNOW,
    WIND_DIRECTION,
    WIND_SPEED,
)
from ridgecast.schemas import (
    NUMERIC_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_HEADERS,
    TABLE_SCHEMAS,
)
from tests.support import create_arrow_table

NAN, INF = float("nan"), float("inf")
STATION_NAMES = [
    "Busy",
    "busy",
    "Busy ",
    'Col, "Upper"',
    "../East/West 50%",
    "Crête",
    "two\nlines",
    "_hidden",
    "NA",
    "😀",
    "￮",
]
STATION_NUMBERS = ["007", "7", " 007", "", *(f"{number:06d}" for number in range(10))]
LOGGERS = ["aa", "AA", "bb", "cc", "never polled"]
RULES = BY_DAY_RULES | {
    SNOW: "snow_depth",
    WIND_DIRECTION: "wind_direction",
    WIND_SPEED: "wind_class",
    CUMULATIVE_PRECIP: None,
    "ens.snow.p25": "unheard_of",
}
STORED_RUNS = [date(2025, 1, day) for day in (3, 4, 10, 11, 12, 19)]
FETCHED_RUNS = [date(2025, 1, 20), date(2025, 1, 21)]


def write_edge_case_tables(folder: str, seed: int) -> None:
    """Write every table to ``folder`` as Parquet, with rows in random order."""
    rng = Random(seed)
    tables = {
        "forecast_stations": _assign_random_ids(rng, _stations(rng)),
        "model_layers": [
            (name, index // 2, f'{name}, "°"', RULES[name])
            for index, name in enumerate(RULES)
        ],
        "capability_docs": _assign_random_ids(rng, _generate_capability_docs(rng)),
        "point_responses": _assign_random_ids(rng, _generate_point_responses(rng)),
        "forecast_samples": _assign_random_ids(rng, _samples(rng)),
        "observations": _assign_random_ids(rng, _generate_observations(rng)),
        "observation_files": list(_generate_uploads(rng)),
        "station_meta": [
            (
                number,
                STATION_NAMES[max(index - 1, 0) % 9],
                *rng.choices([True, True, False, None], k=4),
            )
            for index, number in enumerate([*STATION_NUMBERS[:-2], "silent"])
        ],
        "telemetry_stations": [
            (logger, len(logger)) for logger in LOGGERS + LOGGERS[:2]
        ],
        "telemetry_responses": _assign_random_ids(rng, _generate_pulls(rng)),
        "telemetry_records": _assign_random_ids(rng, _generate_records(rng)),
    }
    for name in TABLE_SCHEMAS:
        rng.shuffle(tables[name])
        pq.write_table(
            create_arrow_table(name, tables[name]), f"{folder}/{name}.parquet"
        )


def _assign_random_ids(rng: Random, rows: Iterator[tuple]) -> list[tuple]:
    """Prepend unique, non-contiguous IDs whose order is independent of the rows' timestamps."""
    row_list = list(rows)
    return [
        (row_id, *row)
        for row_id, row in zip(
            rng.sample(range(3 * len(row_list)), len(row_list)), row_list
        )
    ]


def _choose_skewed_key(rng: Random, keys: list) -> object:
    """Return the first key a third of the time, and a uniformly random key otherwise."""
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def _maybe_corrupt(
    rng: Random, value: object, *replacements: object, share: float = 0.08
) -> object:
    return rng.choice(replacements) if rng.random() < share else value


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def _stations(rng: Random) -> Iterator[tuple]:
    for name in [*STATION_NAMES, *STATION_NAMES[3:6], None, ""]:
        coordinates = (
            rng.choice([-0.25, 0.0, 0.1, 0.25, 0.35, 0.250001]) for _ in "xy"
        )
        yield name, *coordinates, *rng.choices(["SW", "NE", "N,E", "", None], k=2)
    yield "off the globe", 0.0, 90.5, "N", "S"
    yield "nowhere", NAN, None, "N", "S"
    yield "edge", 180.0, -90.0, "N", "N"


def _time_axis(run_date: date, layer: str) -> list[datetime]:
    """Return a layer's advertised time steps. Snapshot layers extend past the forecast horizon."""
    step = 204 * HOUR if RULES[layer] == "snapshot" else 9 * HOUR
    return [
        _midnight(run_date)
        - (0 if RULES[layer] == "snapshot" else 3) * HOUR
        + index * step
        for index in range(5)
    ]


def _generate_capability_docs(rng: Random) -> Iterator[tuple]:
    for run_date in STORED_RUNS[1:] + FETCHED_RUNS:
        layers = []
        for layer in RULES:
            start, second, *_, end = _time_axis(run_date, layer)
            extent = f"{start.isoformat()}Z/{(end - MINUTE).isoformat()}Z/PT{(second - start) // HOUR}H"
            advertised_extent = _maybe_corrupt(
                rng, extent, "", extent.replace("H", "S"), f"\n {extent} ,x"
            )
            layers.append(
                f'<Layer><Name>{layer}</Name><Dimension name="time">{advertised_extent}</Dimension></Layer>'
            )
        body = f"<WMS_Capabilities><Layer>{''.join(layers)}</Layer></WMS_Capabilities>"
        for text in (body, body[:500], None):
            yield run_date, _midnight(run_date), text


def _generate_sample_value(rng: Random, layer: str) -> float:
    if layer == WIND_DIRECTION:
        return rng.choice([0, 134.9, 135, 314.9, 315, 360, -100, -225, -500, 720])
    if layer == WIND_SPEED:
        return rng.choice([-1, 1, 1.01, 7, 7.01, 11, 17, 17.01])
    if ".ge" in layer:
        return rng.choice([-1, 0, 10, 29.9, 30, 70, 99.5, 100, 101])
    return rng.choice([-2.5, -0.4, 0, 0.1, 0.2, 2.2, 0.5, 1.5, 12.5, 25, 75])


def _generate_point_responses(rng: Random) -> Iterator[tuple]:
    for run_date, station, layer in product(
        FETCHED_RUNS, [*STATION_NAMES[:7], "unlisted"], RULES
    ):
        for valid_time in [
            *_time_axis(run_date, layer),
            _midnight(run_date) + MICROSECOND,
        ]:
            for _ in range(
                rng.choice([0, 0, 1, 3])
                if run_date == FETCHED_RUNS[1]
                else rng.choice([2, 3, 4])
            ):
                line = f"value_0 = '{_generate_sample_value(rng, layer)}'\n".encode()
                body = _maybe_corrupt(
                    rng,
                    line,
                    None,
                    b"",
                    b"\xff",
                    line * 2,
                    b"value_0=1..5",
                    b"\t value_0=.5e1 \r\n",
                )
                sent_at = _midnight(run_date) + rng.randrange(12) * 5 * MINUTE
                status = _maybe_corrupt(rng, 200, None, 429, 204, share=0.15)
                yield run_date, station, layer, valid_time, sent_at, rng.random(), status, body, None


def _samples(rng: Random) -> Iterator[tuple]:
    for _ in range(30_000):
        run_date = rng.choice(STORED_RUNS)
        layer = _choose_skewed_key(rng, list(RULES))
        day = rng.choice(
            [
                run_date - DAY,
                run_date,
                run_date + DAY,
                run_date + 15 * DAY,
                run_date + 16 * DAY,
                date(2025, 1, 11),
            ]
        )
        valid_time = _midnight(day) + _maybe_corrupt(
            rng, rng.choice([0, 0, 6, 8, 15]) * HOUR, MICROSECOND, 359.5 * MINUTE
        )
        value = _maybe_corrupt(rng, _generate_sample_value(rng, layer), None, NAN, INF)
        yield run_date, _choose_skewed_key(
            rng, [*STATION_NAMES[:7], "unlisted", ""]
        ), layer, valid_time, value
    yield STORED_RUNS[0], "old and empty", "unknown layer", datetime(2001, 1, 1), None
    yield date(2025, 1, 18), STATION_NAMES[7], SNOW, datetime(2025, 1, 19), 3.0
    yield STORED_RUNS[-1], STATION_NAMES[7], SNOW, datetime(2025, 3, 9, 2, 30), NAN


def _generate_observation(
    rng: Random, station_number: str | None, time: datetime, base_value: float
) -> dict:
    date_strings = [f"{time:%m/%d/%Y}", f"{time.month}/{time.day}/{time.year}"]
    time_strings = [f"{time:%H:%M}", f"{time.hour}:{time.minute}"]
    readings = dict.fromkeys(NUMERIC_COLUMNS, base_value) | {
        "hourly_precip": rng.choice([0.0] * 12 + [0.1, 0.2, 0.7]),
        "precip_gauge_total": rng.choice([3.3, 8.3, 8.4, 20.0]),
        "wind_dir": rng.choice([22.5, 22.4, 337.5, 360.0, 400.0]),
    }
    edge_values = (None, None, NAN, INF, -30.0, -30.1, -0.1, 25.2, 150.0, 150.1)
    return {
        name: _maybe_corrupt(rng, value, *edge_values)
        for name, value in readings.items()
    } | {
        "station_number": station_number,
        "station_name": _maybe_corrupt(rng, 'a, "b"', None, " b"),
        "date_text": _maybe_corrupt(
            rng,
            rng.choice(date_strings),
            None,
            "2/30/2025",
            "1/5/25",
            date_strings[0] + " ",
            share=0.02,
        ),
        "time_text": _maybe_corrupt(
            rng, rng.choice(time_strings), None, "24:00", "7:60", "7:05:10", share=0.02
        ),
        "road_status": _maybe_corrupt(rng, "dry", None, " ICE", "slush"),
    }


def _generate_observations(rng: Random) -> Iterator[tuple]:
    # The last start time is just before the spring DST transition in the session time zone.
    start_times = [
        datetime(2025, 1, 9),
        datetime(2025, 1, 17, 12),
        datetime(2025, 3, 8, 22),
    ]
    for station_number, start in product([*STATION_NUMBERS, None], start_times):
        if start.month > 1 and rng.random() < 0.7:
            continue
        time, base_value = start, 0.0
        for _ in range(
            500 if station_number == STATION_NUMBERS[0] else rng.choice([15, 70, 70])
        ):
            step = (
                rng.choice([MINUTE, 9 * MINUTE])
                if station_number == STATION_NUMBERS[0]
                else HOUR
            )
            time += _maybe_corrupt(rng, step, 3 * HOUR, 6 * HOUR, 7 * HOUR, share=0.03)
            base_value = _maybe_corrupt(
                rng, base_value, 0.0, 3.6, 10.0, 10.1, 13.6, share=0.1
            )
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                row = _generate_observation(rng, station_number, time, base_value)
                yield time + rng.randrange(4) * DAY, *(
                    row[name] for name in OBSERVATION_COLUMNS
                )


def _generate_uploads(rng: Random) -> Iterator[tuple]:
    uploaded_at = datetime(2025, 1, 19)
    file_names = [
        "a.csv",
        "B.csv",
        "_c.csv",
        ".d.csv",
        "e f+%20:[1].csv",
        "é.csv",
        "1-x.csv",
    ]
    for index, name in enumerate([*file_names, "x=1/g.csv", "../h.csv", "i.CSV"]):
        columns = rng.sample(OBSERVATION_COLUMNS, len(OBSERVATION_COLUMNS) - index % 3)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, 1]),
        )
        writer.writerow(
            [*(OBSERVATION_HEADERS[column] for column in columns), "Remarks"]
        )
        for hour in range(30):
            row = _generate_observation(
                rng,
                _choose_skewed_key(rng, STATION_NUMBERS),
                datetime(2025, 1, 18) + hour * HOUR,
                index,
            )
            fields = [
                _maybe_corrupt(
                    rng, row[column], "NA", "NaN", " 1e2 ", "ERR", share=0.03
                )
                for column in columns
            ]
            writer.writerow(
                _maybe_corrupt(rng, [*fields, "x"], [], fields[:9], fields * 2)
            )
        modified_at = uploaded_at + rng.choice([0, 1, 2]) * MICROSECOND
        yield name, modified_at, rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()
    yield from [
        ("empty.csv", uploaded_at - DAY, ""),
        ("blank.csv", uploaded_at, "\ufeff\r\n"),
        ("bare.csv", uploaded_at + DAY, "a,b"),
    ]


def _generate_pulls(rng: Random) -> Iterator[tuple]:
    for _ in range(90):
        start = datetime(2025, 1, 20) + rng.randrange(40) * 30 * MINUTE
        records = [
            {
                "time": _maybe_corrupt(
                    rng,
                    f"2025-01-20T04:{rng.choice('0123')}0:00",
                    None,
                    5,
                    "2025-02-30T00:00:00",
                ),
                "sensor": _maybe_corrupt(
                    rng, rng.choice(["wind", "Wind"]), None, 5, ["wind"]
                ),
                _maybe_corrupt(rng, "value", "Value"): _maybe_corrupt(
                    rng, rng.randrange(9) / 2, None, "3.5", True, {}, 7
                ),
            }
            for _ in range(rng.randrange(6))
        ]
        columnar = {
            name: [record.get(name) for record in records]
            for name in ("time", "sensor", "value")
        }
        error_payload = {
            "timestamp": "2025-03-09T04:30:00.5+02:00",
            "error": 'a "b"',
            "message": None,
            "path": 5,
        }
        body = json.dumps(
            _maybe_corrupt(
                rng,
                rng.choice([records, columnar]),
                {},
                [1],
                columnar | {"x": []},
                None,
                share=0.2,
            )
        )
        status = _maybe_corrupt(rng, 200, None, 204, 401, share=0.25)
        text = _maybe_corrupt(
            rng,
            json.dumps(error_payload) if status == 401 else body,
            None,
            "",
            body[:-1],
            body + " x",
        )
        end = start + _maybe_corrupt(
            rng, 60 * MINUTE, timedelta(0), -HOUR, HOUR - MICROSECOND, share=0.2
        )
        yield rng.choice([1, 2]), _choose_skewed_key(
            rng, [*LOGGERS[:-1], "unlisted"]
        ), start, end, status, text
    yield 2, LOGGERS[
        1
    ], LAST_PULL - 2 * HOUR, LAST_PULL, 200, '[{"sensor": "wind"}, {}]'


def _generate_records(rng: Random) -> Iterator[tuple]:
    for _ in range(500):
        start = rng.choice([datetime(2025, 1, 19, 20), datetime(2025, 3, 9)])
        record_time = (
            start
            + rng.randrange(30) * 20 * MINUTE
            + _maybe_corrupt(rng, timedelta(0), MICROSECOND, -MICROSECOND)
        )
        sensor = _maybe_corrupt(rng, "wind", None, "snow", share=0.3)
        value = _maybe_corrupt(rng, 1.5, None, NAN, INF, 2.0, share=0.4)
        yield _choose_skewed_key(
            rng, [*LOGGERS[:-1], "unlisted"]
        ), sensor, _maybe_corrupt(rng, record_time, None), start, value
