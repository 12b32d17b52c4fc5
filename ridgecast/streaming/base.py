"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.streaming import StreamingQuery

from ridgecast.session import temporary_settings
from ridgecast.sources.stored_table import Reducer, StoredTable
from ridgecast.sources.workspace import short_lived_copies

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_IN_LIST_SIZE = 100


class StreamingJob(ABC):
    """Applies a stream's micro-batches to tables stored in ``folder`` alongside the stream's checkpoint.

    Uploads that arrive days late are still valid, so a watermark would drop data, and without one a state store
    would grow unbounded. State is therefore kept in merge-on-read tables, to which each batch appends only its
    changes. Replaying a batch is idempotent, so a restart neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job, resuming from its checkpoint, with a trigger such as ``processingTime``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).outputMode("update")
        return writer.foreachBatch(self._run).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        # Cap listing parallelism: a backlog may have thousands of files, and Spark would launch a task for each.
        with temporary_settings(
            self.spark,
            {_LISTING_PARALLELISM_CONF: self.spark.sparkContext.defaultParallelism},
        ):
            self.start(stream_df, availableNow=True).awaitTermination()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result over all batches processed so far."""

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_copies(self.spark):
            self.apply(batch_df, batch_id)

    def _table(
        self, name: str, partition_expr: Column | None = None, **options: str | Reducer
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", partition_expr, **options
        )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column so later log entries can supersede earlier ones."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def newest_entries(entries: DataFrame, key: Sequence[str], *age: str) -> DataFrame:
    """Return the latest entries per key, including ties, ranked by the ``age`` columns and then ``batch_id``."""
    newest_first = Window.partitionBy(*key).orderBy(*map(desc, (*age, "batch_id")))
    return (
        entries.withColumn("age", rank().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


def build_station_filter(affected_keys: DataFrame, column: str = "station") -> Column:
    """Build a pushdown predicate for the affected stations, or an always-true one if there are too many."""
    station_names = [
        row[0]
        for row in affected_keys.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_SIZE + 1)
        .collect()
    ]
    return (
        col(column).isin(station_names)
        if len(station_names) <= _MAX_IN_LIST_SIZE
        else lit(True)
    )
