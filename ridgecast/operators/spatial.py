"""Neighbour search and station clustering, using a spatial grid index to avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    transform,
)

from ridgecast.operators.forecast.stations import BOX_HALF_WIDTH
from ridgecast.operators.graph import connected_components
from ridgecast.operators.keyed import lookup
from ridgecast.sources.workspace import materialise

_COLUMN_STRIDE = 1 << 32
_SPLITS_PER_SIDE = 16
# Bitmask that maps a cell ID to the ID of its tile of 64x64 cells.
_TILE_MASK = ~(63 * _COLUMN_STRIDE + 63)


@dataclass(frozen=True)
class Grid:
    """Grid index for rows with ``x`` and ``y`` in degrees, with square cells as wide as the search range ``reach``.

    Points in the same cell are all in range of each other, and a point's neighbours all lie in its 3x3 neighbourhood.
    """

    reach: float

    @property
    def side(self) -> float:
        """Cell side length: the smallest distance that exceeds ``reach`` when rounded to six decimals."""
        return round(self.reach + 5e-7, 7)

    def cell(self) -> Column:
        """Return the row's cell ID."""
        return floor(col("x") / self.side) * _COLUMN_STRIDE + floor(
            col("y") / self.side
        )

    def around(self, cell: Column) -> Column:
        """Return the IDs of the cell and its eight neighbours."""
        return array(
            *(
                cell + (dx * _COLUMN_STRIDE + dy)
                for dx in (-1, 0, 1)
                for dy in (-1, 0, 1)
            )
        )

    def with_sums_around(
        self, df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
    ) -> DataFrame:
        """Add an ``around`` struct with the per-key sums of ``value_cols`` over the 3x3 neighbourhood of ``cell``.

        The neighbourhood is three contiguous ID ranges, so it is summed with range windows partitioned by tile.
        Only rows on a tile boundary are replicated to the adjacent tiles.
        """
        tile_window = Window.partitionBy(*key, "tile").orderBy("cell")
        windows = [
            tile_window.rangeBetween(dx * _COLUMN_STRIDE - 1, dx * _COLUMN_STRIDE + 1)
            for dx in (-1, 0, 1)
        ]
        sums = (
            sum(coalesce(F.sum(name).over(w), lit(0)) for w in windows).alias(name)
            for name in value_cols
        )
        tiles = array_distinct(
            transform(
                self.around(col("cell")), lambda cell: cell.bitwiseAND(_TILE_MASK)
            )
        )
        return (
            df.filter(col("cell").isNotNull())
            .withColumn("tile", explode(tiles))
            .withColumn("around", struct(*sums))
            .filter(col("tile") == col("cell").bitwiseAND(_TILE_MASK))
            .drop("tile")
        )

    def reaches(self, x: Column, y: Column) -> Column:
        """Check whether the row's point is in range of ``(x, y)`` on both axes."""
        return (F.abs(col("x") - x) < self.side) & (F.abs(col("y") - y) < self.side)

    def touches_box(self) -> Column:
        """Check whether any part of the row's box (see ``bounding_box_aggregates``) is in range of its point."""
        return self.reaches(
            *(greatest(f"min_{axis}", least(axis, f"max_{axis}")) for axis in "xy")
        )

    def covers_box(self) -> Column:
        """Check whether the row's entire box (see ``bounding_box_aggregates``) is in range of its point."""
        return self.reaches(col("min_x"), col("min_y")) & self.reaches(
            col("max_x"), col("max_y")
        )

    def square(self, depth: int) -> Column:
        """Return a struct of the row's ``cell`` and the coordinates of its square after ``depth`` subdivisions."""
        splits = float(_SPLITS_PER_SIDE**depth) if depth else 0.0
        return struct(
            "cell",
            *(floor(col(axis) / self.side * splits).alias(axis) for axis in "xy"),
        )


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum of ``x`` and ``y``."""
    return [F.min(axis).alias(f"min_{axis}") for axis in "xy"] + [
        F.max(axis).alias(f"max_{axis}") for axis in "xy"
    ]


def cluster_stations(
    stations: DataFrame, max_distance: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Transitively cluster usable stations within ``max_distance``, naming each cluster after its first station.

    Stations in the same cell are always connected, so connected components run on the graph of cells. Its size is
    bounded by the number of cells on the globe, regardless of the station count.
    """
    grid = Grid(max_distance)
    usable = stations.filter("usable").select("station", "x", "y")
    station_counts = usable.groupBy("x", "y").agg(
        count("*").alias("stations"), F.min("station").alias("first")
    )
    points = materialise(station_counts.withColumn("cell", grid.cell()), "places")
    squares_in_range = _find_squares_in_range(points, grid)

    roots = connected_components(
        squares_in_range.select(col("home").alias("a"), col("square.cell").alias("b"))
    )
    labelled = points.join(
        roots.withColumnRenamed("node", "cell"), "cell", "left"
    ).withColumn("root", coalesce("root", "cell"))
    clusters = labelled.groupBy("root").agg(
        F.min("first").alias("group_name"), F.sum("stations").alias("group_size")
    )
    neighbour_counts = squares_in_range.groupBy("x", "y").agg(
        (F.sum("stations") - 1).alias("links")
    )
    enriched_points = lookup(labelled, clusters, ["root"], spread_by="first").join(
        neighbour_counts, ["x", "y"]
    )
    return lookup(usable, enriched_points, ["x", "y"], spread_by="station").select(
        "station", "group_name", "group_size", "links"
    )


def _find_squares_in_range(points: DataFrame, grid: Grid) -> DataFrame:
    """For each point, find disjoint squares that together contain exactly the ``stations`` in its range.

    Each point is joined to its 3x3 neighbourhood. A square whose stations are all in range or all out of range is
    resolved by its bounding box; only squares that straddle the range boundary are subdivided and joined again.
    """
    point_cols = ["x", "y", "home"]
    probes = points.withColumnRenamed("cell", "home").withColumn(
        "cell", explode(grid.around(col("home")))
    )
    unresolved = probes.select(*point_cols, grid.square(0).alias("parent"))
    resolved = []
    while not resolved or not unresolved.isEmpty():
        depth = len(resolved)
        squares = points.groupBy(
            grid.square(max(depth - 1, 0)).alias("parent"),
            grid.square(depth).alias("square"),
        )
        boxes = squares.agg(
            F.sum("stations").alias("stations"), *bounding_box_aggregates()
        )
        overlaps = lookup(unresolved, boxes, ["parent"], spread_by="x").filter(
            grid.touches_box()
        )
        matches = materialise(
            overlaps.select(
                *point_cols, "square", "stations", grid.covers_box().alias("whole")
            ),
            "squares",
        )
        resolved.append(matches.filter("whole"))
        unresolved = matches.filter(~col("whole")).select(
            *point_cols, col("square").alias("parent")
        )
    return reduce(DataFrame.unionByName, resolved)
