"""Streaming jobs for station uploads and observations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridgecast.jobs.observations import ObservationArchive
from ridgecast.operators.keyed import deduplicate_by_key
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    get_registered_observations,
)
from ridgecast.operators.observations.conditions import (
    SUMMARY_READINGS,
    select_boundary_rows,
    compute_latest_conditions,
)
from ridgecast.operators.observations.parsing import split_records
from ridgecast.schemas import OBSERVATION_KEY
from ridgecast.sources.uploads import read_lines
from ridgecast.streaming.base import (
    StreamingJob,
    newest_entries,
    build_station_filter,
    with_batch_id,
)


class ArchiveStream(StreamingJob):
    """Archives each observation from ``UploadFolder.watch`` exactly once, even if it arrives late or is resent."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = ObservationArchive(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_uploads = self.archive.unconsumed(batch_df)
        if not new_uploads.isEmpty():
            self.archive.merge(
                new_uploads, split_records(read_lines(new_uploads)), by_arrival=True
            )

    def read(self) -> DataFrame:
        return self.archive.read().drop("ingest_seq")


class ConditionsStream(StreamingJob):
    """Maintains each named station's latest conditions, keeping only the few rows needed to compute them as state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame,
        limits: Limits = DEFAULT_LIMITS,
    ):
        super().__init__(spark, folder)
        self._register = register
        self._limits = limits
        self._deciding = self._table("deciding_rows", resolve=_merge_boundary_rows)
        self._summary = self._table(
            "summary", resolve=partial(newest_entries, key=["station"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        observations = get_registered_observations(
            batch_df, self._register, *SUMMARY_READINGS
        )
        affected_keys = self._deciding.append(
            select_boundary_rows(observations), batch_id=batch_id
        ).rows.select("name")
        boundary_rows = (
            self._deciding.read()
            .filter(build_station_filter(affected_keys, "name"))
            .join(affected_keys, "name", "left_semi")
        )
        self._summary.append(
            with_batch_id(
                compute_latest_conditions(boundary_rows, self._limits), batch_id
            ),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return self._summary.read().drop("batch_id")


def _merge_boundary_rows(entries: DataFrame) -> DataFrame:
    """Merge ``select_boundary_rows`` output across batches. Each station has few enough rows for a window function."""
    station_window = Window.partitionBy("name")
    is_latest = col("obs_time") == F.max("obs_time").over(station_window)
    is_first_ingested = col("ingest_seq") == F.min("ingest_seq").over(station_window)
    boundary_rows = (
        entries.withColumn("decides", is_latest | is_first_ingested)
        .filter("decides")
        .drop("decides")
    )
    return deduplicate_by_key(boundary_rows, ["name", *OBSERVATION_KEY], "ingest_seq")
