"""Parse uploaded CSV files whose headers differ from file to file.

Spark's CSV reader matches columns by position across all files in a scan. This module reads the files as text
and joins each line to its own file's header, so a single scan handles any number of layouts and large files
can still be split across tasks.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_position,
    array_remove,
    arrays_overlap,
    col,
    count,
    count_if,
    explode_outer,
    first,
    floor,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from ridgecast.functions.numbers import parse_decimal
from ridgecast.functions.text import split_cells
from ridgecast.schemas import (
    NUMERIC_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_HEADERS,
    OBSERVATION_KEY,
    TEXT_COLUMNS,
)
from ridgecast.sources.workspace import materialise

NULL_MARKERS = ["", "NA", "NaN"]

_HEADERS = list(OBSERVATION_HEADERS.values())
_BLOCK_KEY = ["file_path", "block"]
_LINES_PER_BLOCK = 50_000


class MissingColumnsError(ValueError):
    """An observation column is missing from every input file, usually because the upload format has changed."""


def is_upload(file_path: Column) -> Column:
    """Check whether a path, relative to the upload folder, is a top-level CSV file."""
    return file_path.endswith(".csv") & ~file_path.contains("/")


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each upload's ``content`` column into lines, matching the output of a folder scan."""
    lines = split(regexp_replace("content", r"\A\x{FEFF}", ""), "\n")
    return (
        files.filter(is_upload(col("file_path")))
        .select("file_path", "modified_at", posexplode(lines).alias("index", "line"))
        .select(
            "file_path",
            "modified_at",
            floor(col("index") / _LINES_PER_BLOCK).alias("block"),
            "line",
        )
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Split non-empty lines into ``cells`` and assign a per-file ``row_no``, with the header as row 0.

    ``lines`` must come directly from a scan, so that they are ordered within each ``block`` of a file. They are
    materialised once to preserve that order and avoid rereading many small files. ``positions`` holds the index of
    each observation column in the file's header, or -1 if it is absent.
    """
    line = col("line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    non_empty_lines = lines.filter(~line.isin("", "\r")).withColumns(
        {"line": stripped_line, "place": monotonically_increasing_id()}
    )
    materialised_lines = materialise(non_empty_lines, "upload-lines")

    file_window = Window.partitionBy("file_path").orderBy("block")
    first_row_no = F.sum("lines").over(file_window) - col("lines")
    blocks = (
        materialised_lines.groupBy(_BLOCK_KEY)
        .agg(
            count("*").alias("lines"),
            F.min("place").alias("start"),
            min_by("line", "place").alias("first"),
        )
        .withColumns(
            {
                "shift": first_row_no - col("start"),
                "header": split_cells(first("first").over(file_window)),
            }
        )
        .select(
            *_BLOCK_KEY, "shift", _header_positions(col("header")).alias("positions")
        )
    )
    lines_with_offsets = materialised_lines.join(
        materialise(blocks, "upload-blocks"), _BLOCK_KEY
    )
    row_no = (col("place") + col("shift")).alias("row_no")
    return lines_with_offsets.select(
        "file_path",
        "modified_at",
        row_no,
        "positions",
        split_cells(line).alias("cells"),
    )


def _header_positions(header: Column) -> Column:
    return array(*(array_position(header, name) - 1 for name in _HEADERS)).cast(
        "array<int>"
    )


def _get_cell(column: str) -> Column:
    return get("cells", get("positions", OBSERVATION_COLUMNS.index(column)))


def _null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(NULL_MARKERS), cell)


def parse_observations(records: DataFrame) -> DataFrame:
    """Parse data rows into typed observation columns. Invalid numbers become null instead of raising an error."""
    # A single transform over the numeric cells is twice as fast as 23 copies of the same generated code.
    numbers = transform(array(*map(_get_cell, NUMERIC_COLUMNS)), parse_decimal)
    typed_columns = {
        name: get("numbers", index) for index, name in enumerate(NUMERIC_COLUMNS)
    }
    typed_columns |= {name: _null_if_missing(_get_cell(name)) for name in TEXT_COLUMNS}
    parsed = (
        records.filter("row_no > 0")
        .withColumn("numbers", numbers)
        .withColumns(typed_columns)
    )
    return parsed.select("file_path", "modified_at", "row_no", *OBSERVATION_COLUMNS)


def require_columns(
    records: DataFrame, columns: Collection[str] = OBSERVATION_COLUMNS
) -> None:
    """Raise ``MissingColumnsError`` if uploads exist and a required column is missing from all of them."""
    if not columns:
        return
    known_headers = records.filter("row_no = 0").select(
        explode_outer(array_intersect("cells", lit(_HEADERS)))
    )
    seen_headers = {row[0] for row in known_headers.distinct().collect()}
    missing = [
        OBSERVATION_HEADERS[name]
        for name in columns
        if OBSERVATION_HEADERS[name] not in seen_headers
    ]
    if seen_headers and missing:
        raise MissingColumnsError(f"no input has the columns {', '.join(missing)}")


def audit_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report merge eligibility, schema drift and malformed data counts for each ``file_path``."""
    missing_columns = F.filter(
        lit(OBSERVATION_COLUMNS), lambda _, index: get("positions", index) < 0
    )
    present_positions = array_remove("positions", -1)
    has_header = col("header").isNotNull()
    state = (
        when(~is_upload(col("file_path")), "ignored")
        .when(~has_header, "empty")
        .when(arrays_overlap(missing_columns, lit(OBSERVATION_KEY)), "no_key")
        .otherwise("ok")
    )
    file_stats = _count_lines(records).withColumn(
        "positions", _header_positions(col("header"))
    )
    return files.join(file_stats, "file_path", "left").select(
        "file_path",
        state.alias("state"),
        when(has_header, missing_columns).alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(_HEADERS)).alias("extra_columns"),
        (present_positions != sort_array(present_positions)).alias("reordered"),
        "data_rows",
        "ragged_rows",
        "bad_numbers",
    )


def _count_lines(records: DataFrame) -> DataFrame:
    """Return each file's header and its counts of data rows, ragged rows and invalid numbers.

    Rows are grouped by cell count, and those outside the header's group are ragged.
    """
    non_null_cells = array_compact(
        transform(array(*map(_get_cell, NUMERIC_COLUMNS)), _null_if_missing)
    )
    invalid_count = size(
        F.filter(non_null_cells, lambda cell: parse_decimal(cell).isNull())
    )
    is_header = col("row_no") == 0
    return (
        records.withColumn("unreadable", invalid_count)
        .groupBy("file_path", size("cells"))
        .agg(
            F.max(when(is_header, col("cells"))).alias("header"),
            count_if(~is_header).alias("rows"),
            F.sum(when(is_header, 0).otherwise(col("unreadable"))).alias("bad_numbers"),
        )
        .groupBy("file_path")
        .agg(
            F.max("header").alias("header"),
            F.sum("rows").alias("data_rows"),
            F.sum(when(col("header").isNull(), col("rows")).otherwise(0)).alias(
                "ragged_rows"
            ),
            F.sum("bad_numbers").alias("bad_numbers"),
        )
    )
