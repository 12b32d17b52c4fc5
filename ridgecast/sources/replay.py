"""Replay recorded tables into jobs that watch input folders, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, percentile_approx, sha2, when

from ridgecast.functions.times import epoch_micros
from ridgecast.operators.observations.parsing import is_upload
from ridgecast.sources.files import write_files
from ridgecast.sources.uploads import UploadFolder
from ridgecast.sources.workspace import scratch_folder

_MAX_FILENAME_BYTES = 255


class ReplayFeed(Protocol):
    """Replayable source of recorded ``rows``, ordered by the numeric ``arrival`` column."""

    rows: DataFrame
    arrival: Column

    def deliver(self, rows: DataFrame) -> None:
        """Write a batch of rows to the stream's input location."""


class TableFeed:
    """Replays a table's rows as Parquet files in a new folder."""

    def __init__(self, rows: DataFrame, arrival_col: str):
        self.rows = rows
        self.arrival = col(arrival_col)
        self._inbox = scratch_folder(rows.sparkSession, "inbox", create=True)

    def stream(self) -> DataFrame:
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            self._inbox
        )

    def deliver(self, rows: DataFrame) -> None:
        rows.write.parquet(self._inbox, mode="append")


class UploadFeed:
    """Restores recorded uploads (``file_path``, ``modified_at``, ``content``) as files in a new ``folder``.

    Files keep their original names. A name that is too long or contains a null byte is replaced by its hash.
    """

    def __init__(self, rows: DataFrame):
        path = col("file_path")
        is_valid = (octet_length(path) <= _MAX_FILENAME_BYTES) & ~path.contains("\0")
        self.rows = rows.filter(is_upload(path)).withColumn(
            "name", when(is_valid, path).otherwise(sha2(path, 256))
        )
        self.arrival = epoch_micros(col("modified_at"))
        input_path = scratch_folder(rows.sparkSession, "inbox", create=True)
        self.folder = UploadFolder(
            rows.sparkSession,
            input_path,
            self.rows.select("name", "file_path", "modified_at"),
        )

    def deliver(self, rows: DataFrame) -> None:
        write_files(rows, self.folder.path)


def restore_uploads(files_df: DataFrame) -> UploadFolder:
    """Restore all recorded uploads to a new upload folder and return it."""
    feed = UploadFeed(files_df)
    feed.deliver(feed.rows)
    return feed.folder


def replay(
    feeds: Sequence[ReplayFeed], process_available: Callable[[], None], waves: int = 3
) -> None:
    """Replay feeds in arrival order as ``waves`` similarly sized batches, calling ``process_available`` after each."""
    for batches in zip(
        *(split_into_batches(feed.rows, feed.arrival, waves) for feed in feeds),
        strict=True,
    ):
        for feed, batch_df in zip(feeds, batches, strict=True):
            feed.deliver(batch_df)
        process_available()


def split_into_batches(
    rows: DataFrame, arrival_col: Column, waves: int
) -> list[DataFrame]:
    """Split rows into ``waves`` similarly sized batches covering consecutive ranges of ``arrival_col``."""
    quantiles = [(i + 1) / waves for i in range(waves)]
    upper_bounds = (
        rows.select(percentile_approx(arrival_col, quantiles, 100)).first()[0]
        or [0] * waves
    )
    remaining_df, batches = rows, []
    for upper_bound in upper_bounds[:-1]:
        batches.append(remaining_df.filter(arrival_col <= upper_bound))
        remaining_df = rows.filter(arrival_col > upper_bound)
    return [*batches, remaining_df]
