"""Read and write a folder with one CSV report per station, using file names that are stable across runs.

A report's first line contains the station name and headers; each remaining line contains a label and its cells.
Report size is bounded by the catalogue and the forecast horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    initcap,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ridgecast.functions.text import join_cells, split_cells
from ridgecast.sources.files import write_files

# A CSV record ends at the next unquoted newline.
_CSV_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 ()_-]{0,99}\z"


def build_report_filename(station: Column) -> Column:
    """Build a station's report file name, using the station name as is when safe, e.g. 'High Pass.csv'.

    Unsafe names are sanitised and given a hash suffix. So are names that are not in title case, which
    prevents collisions on case-insensitive file systems.
    """
    is_safe = station.rlike(_SAFE_NAME_PATTERN) & (station == initcap(station))
    sanitised_name = regexp_replace(station, "[^A-Za-z0-9]+", "+").substr(1, 60)
    hashed_name = concat(sanitised_name, lit("~"), sha2(station, 256).substr(1, 24))
    return concat(when(is_safe, station).otherwise(hashed_name), lit(".csv"))


def write_reports(lines_df: DataFrame, folder: str) -> None:
    """Overwrite the reports for the stations in ``lines_df``, leaving other files in the folder unchanged.

    ``lines_df`` comes from ``operators.forecast.layout`` and contains one run per station.
    """
    body = struct("position", join_cells(concat(array("label"), "cells")).alias("text"))
    reports_df = lines_df.groupBy("run_date", "station").agg(
        any_value("headers").alias("headers"),
        sort_array(collect_list(body))["text"].alias("body"),
    )
    header = join_cells(concat(array("station"), "headers"))
    content = concat_ws("\n", header, "body", lit(""))
    write_files(
        reports_df.select(
            build_report_filename(col("station")).alias("name"),
            content.alias("content"),
        ),
        folder,
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all reports in the folder, converting empty cells to null."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    parsed_df = files_df.select(
        transform(
            regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 0), split_cells
        ).alias("rows")
    )
    lines_df = parsed_df.select(
        col("rows")[0].alias("header"),
        posexplode_outer("rows").alias("position", "row"),
    )
    return lines_df.filter(col("position") > 0).select(
        col("header")[0].alias("station"),
        "position",
        col("row")[0].alias("label"),
        _drop_first_cell("header").alias("headers"),
        transform(_drop_first_cell("row"), lambda cell: when(cell != "", cell)).alias(
            "cells"
        ),
    )


def _drop_first_cell(cells_col: str) -> Column:
    return F.slice(cells_col, 2, size(cells_col))
