"""Cluster station days into weather types, such as cold and calm or mild and stormy."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    lit,
    posexplode,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from ridgecast.sources.stored_table import StoredTable

FEATURES = ["tmin", "tmax", "precip", "wind_mean"]


@dataclass(frozen=True)
class DayTypes:
    """K-means model with ``centres`` in standardised feature space (zero mean, unit variance)."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, days: DataFrame, num_clusters: int = 6, seed: int = 0) -> DayTypes:
        """Fit k-means to days with no missing features. The input is scanned repeatedly, so materialise it first."""
        scales = (
            when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)
            for name in FEATURES
        )
        count, *scaling_params = days.agg(
            F.count("*"), array(*map(avg, FEATURES)), array(*scales)
        ).first()
        model = cls(*scaling_params, centres=[])
        if not count:
            return model
        features_df = days.select(array_to_vector(model._point()).alias("features"))
        kmeans_model = KMeans(k=num_clusters, seed=seed, tol=0.004, maxIter=200).fit(
            features_df
        )
        clusters = zip(
            kmeans_model.clusterCenters(),
            kmeans_model.summary.clusterSizes,
            strict=False,
        )
        return replace(
            model, centres=[centre.tolist() for centre, size in clusters if size]
        )._filled_up(days, num_clusters)

    def _filled_up(self, days: DataFrame, num_clusters: int) -> DayTypes:
        """Reseed empty clusters with the points furthest from their nearest centre."""
        model = self
        while len(model.centres) < num_clusters:
            furthest = F.max(struct(array_min(model._distances()), model._point()))
            distance, point = days.agg(furthest).first()[0]
            if not distance:
                break
            model = replace(model, centres=[*model.centres, point])
            assigned_types = model.apply(days).agg(collect_set("day_type")).first()[0]
            model = replace(
                model,
                centres=[
                    model.centres[day_type] for day_type in sorted(assigned_types)
                ],
            )
        return model

    def apply(self, days: DataFrame) -> DataFrame:
        """Add a ``day_type`` column with the index of the nearest centre."""
        nearest_index = array_position("distances", array_min("distances")) - 1
        distances_df = days.withColumn("distances", self._distances())
        return distances_df.select(
            *days.columns, nearest_index.cast("int").alias("day_type")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per cluster, with its centre in both standardised and original units."""
        centres_df = spark.range(1).select(
            posexplode(self._centres()).alias("day_type", "centre")
        )
        model_df = centres_df.withColumns(
            {
                "means": _double_array_lit(self.means),
                "scales": _double_array_lit(self.scales),
            }
        )
        unscaled_cols = {
            name: col("centre")[index] * col("scales")[index] + col("means")[index]
            for index, name in enumerate(FEATURES)
        }
        StoredTable(spark, path).overwrite(model_df.withColumns(unscaled_cols))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DayTypes:
        rows = StoredTable(spark, path).read().orderBy("day_type").collect()
        return cls(rows[0].means, rows[0].scales, [row.centre for row in rows])

    def _point(self) -> Column:
        scaling_params = zip(FEATURES, self.means, self.scales, strict=True)
        return array(
            *((col(name) - mean) / scale for name, mean, scale in scaling_params)
        )

    def _centres(self) -> Column:
        return lit(self.centres).cast("array<array<double>>")

    def _distances(self) -> Column:
        def squared_distance(centre: Column) -> Column:
            diffs = zip_with(self._point(), centre, lambda x, y: x - y)
            return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

        return transform(self._centres(), squared_distance)


def _double_array_lit(values: list[float]) -> Column:
    return lit(values).cast("array<double>")
