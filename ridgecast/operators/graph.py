"""Compute connected components for graphs of any size and topology."""

from __future__ import annotations

from itertools import cycle
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, when

from ridgecast.operators.keyed import lookup
from ridgecast.sources.workspace import materialise, short_lived_copies

_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the ``a``-``b`` edge list to its ``root``, the smallest node in its component.

    Alternates the small-star and large-star steps from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), roughly halving path lengths each round, until neither changes an edge. A node's neighbours
    are never collected in a single task.
    """
    directed_edges = edges.select(
        greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with short_lived_copies(edges.sparkSession):
        links = materialise(
            directed_edges.filter(col("node") != col("root")).distinct(), "links"
        )
        # The edge count never grows and is often small, so size partitions once to cut per-step task and file overhead.
        num_partitions = ceil(links.count() / _EDGES_PER_TASK)
        steps, stable_steps = cycle([_small_star, _large_star]), 0
        while num_partitions and stable_steps < 2:
            least = (
                links.groupBy("node")
                .agg(F.min("root").alias("least"))
                .coalesce(num_partitions)
            )
            updated_links = (
                next(steps)(links, least)
                .groupBy("node", "root")
                .agg(bool_or("moved").alias("moved"))
            )
            checkpoint = materialise(updated_links.coalesce(num_partitions), "links")
            links, stable_steps = checkpoint.drop("moved"), (
                stable_steps + 1 if checkpoint.filter("moved").isEmpty() else 0
            )
        return materialise(links, "components", keep=True)


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour, given by ``least``."""
    is_relinked = col("root") != col("least")
    return lookup(links, least, ["node"], spread_by="root").select(
        when(is_relinked, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        is_relinked.alias("moved"),
    )


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour in ``least``, if the target has a smaller neighbour."""
    return lookup(
        links,
        least.withColumnRenamed("node", "root"),
        ["root"],
        spread_by="node",
        how="left",
    ).select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )
