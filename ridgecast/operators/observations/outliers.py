"""Detect temperatures that pass range checks but are outliers for the station's day or among nearby stations."""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    size,
    sort_array,
    stddev_pop,
    struct,
    to_date,
    when,
)

from ridgecast.operators.forecast.stations import BOX_HALF_WIDTH
from ridgecast.operators.keyed import lookup, spread
from ridgecast.operators.spatial import Grid
from ridgecast.sources.workspace import materialise, short_lived_copies

# Prevents floating-point error from clipping a day of identical values.
_EPSILON = 1e-6
_BANDS_PER_TOLERANCE = 4
_MAX_BAND = 40
_MIN_BLOCK_SIZE = 64


class _Locations(NamedTuple):
    name: np.ndarray
    x: np.ndarray
    y: np.ndarray


def find_sigma_clip_outliers(series: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return the rows removed by iterative sigma clipping per station and day, with the pass that removed each.

    A station has at most 1,440 rows per day, so all passes run in a single UDF call. Only days whose minimum or
    maximum would be clipped in the first pass are sent to NumPy.
    """

    @pandas_udf("array<int>")
    def sigma_clip_udf(daily_temps: pd.Series) -> pd.Series:
        return daily_temps.map(lambda temps: _compute_clipping_passes(temps, sigmas))

    max_deviation = greatest(F.max("temp") - avg("temp"), avg("temp") - F.min("temp"))
    outlier_days = (
        series.where(col("temp").isNotNull())
        .groupBy("station_number", to_date("obs_time"))
        .agg(
            sort_array(collect_list(struct("obs_time", "temp"))).alias("rows"),
            (max_deviation > sigmas * stddev_pop("temp") + _EPSILON / 2).alias(
                "has_spike"
            ),
        )
        .where("has_spike")
        .withColumn("clip_round", sigma_clip_udf("rows.temp"))
    )
    return (
        outlier_days.select("station_number", inline(arrays_zip("rows", "clip_round")))
        .where(col("clip_round") > 0)
        .select("station_number", "rows.obs_time", "rows.temp", "clip_round")
    )


def _compute_clipping_passes(temps: np.ndarray, sigmas: float) -> np.ndarray:
    """Return the 1-based pass in which each value is clipped, or 0 if it is never clipped."""
    clip_passes = np.zeros(len(temps), dtype=np.int32)
    while (is_retained := clip_passes == 0).any():
        is_outlier = is_retained & (
            np.abs(temps - temps[is_retained].mean())
            > sigmas * temps[is_retained].std() + _EPSILON
        )
        if not is_outlier.any():
            break
        clip_passes[is_outlier] = clip_passes.max() + 1
    return clip_passes


def get_station_locations(register: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the coordinates of each station number by joining to the forecast station list on name."""
    usable_stations = stations.where("usable").select(
        col("station").alias("name"), "x", "y"
    )
    return register.select("station_number", "name").join(usable_stations, "name")


def find_neighbour_outliers(
    series: DataFrame,
    locations: DataFrame,
    tolerance: float = 10.0,
    max_distance: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Return rows whose temperature is more than ``tolerance`` from the exact median of at least two neighbours.

    Neighbours are rows with the same timestamp and a different station name within ``max_distance`` degrees. A
    histogram prefilter eliminates nearly every row, so medians are computed only for the remaining candidates.
    """
    grid = Grid(max_distance)
    name_counts = locations.groupBy("name").agg(count("*").alias("namesakes"))
    temperatures = series.select("station_number", "obs_time", "temp").dropna()
    with short_lived_copies(series.sparkSession):
        station_cells = materialise(
            locations.join(name_counts, "name").withColumn("cell", grid.cell()),
            "places",
        )
        readings = materialise(
            lookup(
                temperatures, station_cells, ["station_number"], spread_by="obs_time"
            ),
            "placed-temperatures",
        )
        candidates = materialise(
            _find_outlier_candidates(
                readings, station_cells.select("cell").distinct(), grid, tolerance
            ),
            "suspects",
        )
        outliers = (
            candidates.join(
                _compute_neighbour_medians(candidates, readings, grid),
                ["obs_time", "name", "x", "y"],
            )
            .select(
                "station_number", "obs_time", "temp", "neighbours", "neighbour_temp"
            )
            .withColumn("deviation", F.round(col("temp") - col("neighbour_temp"), 6))
            .where((col("neighbours") >= 2) & (F.abs("deviation") > tolerance))
        )
        return materialise(outliers, "neighbour-outliers", keep=True)


def _explode_neighbour_cells(df: DataFrame, grid: Grid) -> DataFrame:
    """Explode each row into one per ``cell`` in its neighbourhood, keeping the original cell as ``home``."""
    return df.withColumn("home", col("cell")).withColumn(
        "cell", explode(grid.around(col("home")))
    )


def _compute_neighbour_medians(
    candidates: DataFrame, readings: DataFrame, grid: Grid
) -> DataFrame:
    """Compute the neighbour count and median temperature for each candidate timestamp, name and location.

    To avoid a pairwise join, all candidates with the same cell and timestamp share one array of readings from the
    surrounding cells. Each reading is replicated at most nine times, and an array holds one reading per station.
    """

    @pandas_udf("neighbours array<bigint>, neighbour_temp array<double>")
    def neighbour_medians_udf(*array_columns: pd.Series) -> pd.DataFrame:
        rows = zip(*array_columns, strict=True)
        results = [
            _compute_medians_in_range(
                _Locations(*row[:3]), _Locations(*row[3:6]), row[6], grid.side
            )
            for row in rows
        ]
        return pd.DataFrame(results, columns=["neighbours", "neighbour_temp"])

    candidate_groups = candidates.groupBy("cell", "obs_time").agg(
        collect_set(struct(*_Locations._fields)).alias("asked")
    )
    nearby_readings = lookup(
        readings,
        _explode_neighbour_cells(candidate_groups.drop("asked"), grid),
        ["cell", "obs_time"],
        spread_by="station_number",
    )
    grouped = spread(nearby_readings, "home", "obs_time").groupBy(
        col("home").alias("cell"), "obs_time"
    )
    neighbourhoods = grouped.agg(
        collect_list(struct(*_Locations._fields, "temp")).alias("around")
    ).where(size("around") > 2)
    query_columns, neighbour_columns = (
        [f"{prefix}.{field}" for field in _Locations._fields]
        for prefix in ("asked", "around")
    )
    exploded_results = inline(
        arrays_zip(*query_columns, "found.neighbours", "found.neighbour_temp")
    )
    return (
        neighbourhoods.join(candidate_groups, ["cell", "obs_time"])
        .withColumn(
            "found",
            neighbour_medians_udf(*query_columns, *neighbour_columns, "around.temp"),
        )
        .select(
            "obs_time",
            exploded_results.alias(*_Locations._fields, "neighbours", "neighbour_temp"),
        )
    )


def _compute_medians_in_range(
    queries: _Locations, neighbours: _Locations, temps: np.ndarray, half_width: float
) -> tuple[np.ndarray, ...]:
    """Return the count and median temperature of in-range, differently named neighbours for each query location.

    Uses square root decomposition: the n rows are sorted by temperature and split into blocks of sqrt(n). Neighbours
    are counted per block with a summed-area table, and only the block containing a median is scanned row by row.
    Each query therefore takes about sqrt(n) steps instead of n.
    """
    temp_order = np.argsort(temps)
    temps = temps[temp_order]
    points = np.column_stack([neighbours.x, neighbours.y])[temp_order]
    centres = np.column_stack([queries.x, queries.y])
    low = centres - half_width
    high = centres + half_width
    query_name_ids, neighbour_name_ids = np.split(
        pd.factorize(np.concatenate([queries.name, neighbours.name[temp_order]]))[0],
        [len(centres)],
    )
    name_order = np.argsort(query_name_ids)
    name_offsets = np.searchsorted(
        query_name_ids[name_order], np.arange(neighbour_name_ids.max() + 2)
    )

    def is_in_range(query_indices: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        return (
            (low[query_indices] < points[row_indices])
            & (points[row_indices] < high[query_indices])
        ).all(axis=-1)

    def count_neighbours(row_indices: np.ndarray) -> np.ndarray:
        same_name_queries = [
            name_order[name_offsets[name_id] : name_offsets[name_id + 1]]
            for name_id in neighbour_name_ids[row_indices]
        ]
        query_indices = np.concatenate(same_name_queries)
        excluded = query_indices[
            is_in_range(
                query_indices, np.repeat(row_indices, list(map(len, same_name_queries)))
            )
        ]
        return _count_in_boxes(points[row_indices], low, high) - np.bincount(
            excluded, minlength=len(centres)
        )

    blocks = np.array_split(
        np.arange(len(temps)), -(-len(temps) // max(isqrt(len(temps)), _MIN_BLOCK_SIZE))
    )
    cumulative_counts = np.cumsum(
        [np.zeros(len(centres), int), *map(count_neighbours, blocks)],
        axis=0,
        dtype=np.int32,
    )
    totals = cumulative_counts[-1].astype(np.int64)
    medians = np.zeros(len(centres))
    for ranks in ((totals - 1) // 2, totals // 2):
        for row_indices, start_ranks, end_ranks in zip(
            blocks, cumulative_counts[:-1], cumulative_counts[1:], strict=True
        ):
            query_indices = np.flatnonzero(
                (start_ranks <= ranks) & (ranks < end_ranks)
            )[:, None]
            running_counts = start_ranks[query_indices] + np.cumsum(
                is_in_range(query_indices, row_indices)
                & (neighbour_name_ids[row_indices] != query_name_ids[query_indices]),
                axis=1,
            )
            medians[query_indices[:, 0]] += (
                temps[
                    row_indices[(running_counts > ranks[query_indices]).argmax(axis=1)]
                ]
                / 2
            )
    return totals, medians


def _count_in_boxes(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count the points strictly inside each bounding box, using a summed-area table over their coordinate ranks."""
    axes = np.sort(points, axis=0).T
    table = np.zeros((len(points) + 1, len(points) + 1), np.int32)
    table[tuple(points.argsort(axis=0).argsort(axis=0).T + 1)] = 1
    table = table.cumsum(axis=0).cumsum(axis=1)
    left, bottom = (
        np.searchsorted(axis, edges, side="right")
        for axis, edges in zip(axes, low.T, strict=True)
    )
    right, top = (
        np.searchsorted(axis, edges) for axis, edges in zip(axes, high.T, strict=True)
    )
    return (
        table[right, top]
        - table[left, top]
        - table[right, bottom]
        + table[left, bottom]
    )


def _find_outlier_candidates(
    readings: DataFrame, cells: DataFrame, grid: Grid, tolerance: float
) -> DataFrame:
    """Return all potential outliers, using counts per cell, timestamp and temperature band.

    The median can be outside the tolerance only if at least as many neighbours are outside it as inside. The count
    in distant bands of the surrounding cells is an upper bound on those outside. The count in close bands of the
    row's own cell, minus stations with the same name, is a lower bound on those inside.
    """
    band = floor(col("temp") * _BANDS_PER_TOLERANCE / tolerance)
    banded = readings.withColumn(
        "band", greatest(least(band, lit(_MAX_BAND)), lit(-_MAX_BAND))
    )
    band_counts = banded.groupBy("cell", "obs_time", "band").count()
    neighbour_band = struct("home", "band", "count").alias("other")
    neighbour_counts = lookup(
        _explode_neighbour_cells(band_counts, grid),
        cells,
        ["cell"],
        spread_by="obs_time",
    ).select("cell", "obs_time", neighbour_band)
    is_close = (F.abs(col("other.band") - col("band")) < _BANDS_PER_TOLERANCE) & (
        greatest(F.abs("band"), F.abs("other.band")) < _MAX_BAND
    )
    is_same_cell = col("other.home") == col("cell")
    bounds = (
        neighbour_counts.join(band_counts.hint("merge"), ["cell", "obs_time"])
        .groupBy("cell", "obs_time", "band")
        .agg(
            F.sum(when(~is_close, col("other.count"))).alias("most_beyond"),
            F.sum(when(is_close & is_same_cell, col("other.count")).otherwise(0)).alias(
                "close_in_cell"
            ),
        )
    )
    return banded.join(bounds.hint("merge"), ["cell", "obs_time", "band"]).where(
        col("most_beyond") >= col("close_in_cell") - col("namesakes")
    )
