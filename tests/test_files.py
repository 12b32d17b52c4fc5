"""File round-trip tests for names and cell values containing special characters."""

from __future__ import annotations

import os
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, explode, lit

from ridgecast.operators.observations.parsing import split_records
from ridgecast.sources.files import TaskFolder
from ridgecast.sources.lists import read_station_list, write_station_list
from ridgecast.sources.replay import restore_uploads
from ridgecast.sources.reports import read_reports, write_reports
from tests.support import at, create_df, collect_sorted

# Synthetic names: every pair of edge-case characters, plus a few whole words.
NAME_FRAGMENTS = [*"aA ,\"'\\/\r\n\t#%+*:._=\0é", "\ufeff", "e\u0301", "😀"]
NAMES = sorted(
    {
        *NAME_FRAGMENTS,
        *map("".join, product(NAME_FRAGMENTS, repeat=2)),
        "NA",
        "null",
        "High Pass",
        "HIGH PASS",
        "é" * 300,
    }
)


def test_station_list_round_trip(spark, tmp_path):
    # Spark's CSV reader drops a NUL adjacent to a quote or a line ending.
    rows = [
        (index, name, index / 7, -1e-9, name, None)
        for index, name in enumerate(NAMES)
        if "\0" not in name
    ]
    write_station_list(
        create_df(spark, "forecast_stations", reversed(rows)), str(tmp_path / "list")
    )
    actual = collect_sorted(read_station_list(spark, str(tmp_path / "list")))
    assert [row[1:] for row in actual] == [row[1:] for row in rows]


def test_reports_round_trip(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a report")
    lines_df = create_df(spark, "station string", [(name,) for name in NAMES]).select(
        "station",
        explode(lit([2, 1])).alias("position"),
        concat("station", "position").alias("label"),
        array(lit("a"), "station").alias("headers"),
        array("station", lit(None)).alias("cells"),
    )
    write_reports(lines_df.withColumn("run_date", lit(None)), str(tmp_path))
    assert collect_sorted(read_reports(spark, str(tmp_path))) == collect_sorted(
        lines_df
    )
    file_names = {file.name.lower() for file in tmp_path.iterdir()}
    assert len(file_names) == len(NAMES) + 1
    assert {"high pass.csv", "notes.txt"} <= file_names


def test_restored_uploads_round_trip(spark):
    files = [
        (f"{name}.csv", at("1969-12-31 23:59:59.999999"), "header") for name in NAMES
    ]
    folder = restore_uploads(create_df(spark, "observation_files", files))
    actual = collect_sorted(split_records(folder.lines()), "file_path", "modified_at")
    assert actual == sorted(file[:2] for file in files if "/" not in file[0])
    assert {"_a.csv", ".a.csv", "a:.csv", "%+.csv"} <= set(os.listdir(folder.path))


@given(
    st.lists(st.sampled_from([b"a", b"bc", b"\n", b"\r\n"])).map(b"".join),
    st.integers(1, 9),
)
def test_block_reads_return_each_line_intact_exactly_once(
    tmp_path_factory, content, block_size
):
    folder = TaskFolder(tmp_path_factory.getbasetemp().as_uri())
    folder.write("blocks.csv", memoryview(content + b"added later"))
    offsets = range(0, len(content), block_size)
    blocks = [
        folder.read_lines("blocks.csv", offset, offset + block_size, len(content))
        for offset in offsets
    ]
    assert [
        line for block in blocks for line in block.splitlines(keepends=True)
    ] == content.splitlines(keepends=True)
