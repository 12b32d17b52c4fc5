"""The observation job: merge an upload folder into the archive, then summarise the latest conditions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from ridgecast.functions.numbers import nan_to_null
from ridgecast.functions.times import parse_obs_date
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    deduplicate_observations,
    parse_observation_times,
)
from ridgecast.operators.observations.climate import wind_polar_points
from ridgecast.operators.observations.conditions import (
    SUMMARY_READINGS,
    select_boundary_rows,
    build_summary_sheet,
)
from ridgecast.operators.observations.parsing import (
    parse_observations,
    require_columns,
    split_records,
)
from ridgecast.schemas import (
    NUMERIC_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_FIELDS,
    OBSERVATION_KEY,
)
from ridgecast.sources.stored_table import StoredTable, partition_by_day
from ridgecast.sources.uploads import UploadFolder, read_lines, write_uploads
from ridgecast.sources.workspace import materialise, short_lived_copies

_INGEST_SEQ_TYPE = (
    "struct<load int, arrived_at timestamp_ntz, file_path string, row_no bigint>"
)
_SCHEMA = f"{OBSERVATION_FIELDS}, ingest_seq {_INGEST_SEQ_TYPE}"
_FILE_VERSION_KEY = ["file_path", "modified_at", "size"]
_PROCESSED_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, size bigint"


class ObservationArchive:
    """An append-only archive of raw observations that keeps the first record for each key.

    Each load inserts only new keys, and reads only the affected day partitions.
    ``ingest_seq`` records the ingestion order: by load, then arrival time (when streaming), file and line.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = StoredTable(
            spark,
            f"{path}/observations",
            partition_by_day(parse_obs_date(col("date_text"))),
            _SCHEMA,
        )
        self._consumed = StoredTable(
            spark,
            f"{path}/consumed_files",
            partition_by_day("modified_at"),
            _PROCESSED_FILES_SCHEMA,
        )
        self._ends = StoredTable(spark, f"{path}/series_ends")

    @property
    def exists(self) -> bool:
        return self._rows.version > 0

    def read(self) -> DataFrame:
        """Return the observation columns, ``ingest_seq`` and ``source_file`` (null for imported rows)."""
        return self._rows.read().withColumn("source_file", col("ingest_seq.file_path"))

    def consumed_files(self) -> DataFrame:
        """Return the uploads whose rows are committed to the archive. The job itself never deletes an upload."""
        return self._consumed.read()

    def unconsumed(self, uploads: DataFrame) -> DataFrame:
        """Return the uploads that are new, or whose modification time or size changed since they were consumed."""
        listed_uploads = materialise(uploads, "listed-uploads")
        if not self._consumed.version:
            return listed_uploads
        consumed_uploads = self._consumed.read(self._consumed.parts_of(listed_uploads))
        return materialise(
            listed_uploads.join(consumed_uploads, _FILE_VERSION_KEY, "left_anti"),
            "new-uploads",
        )

    def series_ends(self) -> DataFrame:
        """Return the rows a summary needs: each station number's first row and the rows at its latest timestamp.

        The result is stored alongside the archive and updated incrementally from the loads since the last call.
        """
        version = self._rows.version
        if self._ends.last_batch < version:
            new_rows = self._rows.read_after(self._ends.last_batch).select(
                "ingest_seq", *OBSERVATION_KEY, *SUMMARY_READINGS
            )
            with short_lived_copies(new_rows.sparkSession):
                self._ends.merge(
                    parse_observation_times(new_rows),
                    lambda df: select_boundary_rows(df, "station_number"),
                    batch_id=version,
                )
        return self._ends.read()

    def import_history(self, observations: DataFrame) -> None:
        """Backfill the archive with externally collected rows, in ``ingest_seq`` order."""
        missing_columns = {
            name: lit(None)
            for name in OBSERVATION_COLUMNS
            if name not in observations.columns
        }
        typed_columns = {
            name: (
                nan_to_null(col(name).cast("double"))
                if name in NUMERIC_COLUMNS
                else col(name).cast("string")
            )
            for name in OBSERVATION_COLUMNS
        }
        self._add(
            observations.withColumns(missing_columns).withColumns(typed_columns),
            None,
            None,
            col("ingest_seq"),
        )

    def merge(
        self, uploads: DataFrame, records: DataFrame, by_arrival: bool = False
    ) -> None:
        """Insert new observations from ``split_records`` output, ordering files by name, or by arrival then name."""
        arrived_at = col("modified_at") if by_arrival else None
        self._add(
            parse_observations(records), arrived_at, col("file_path"), col("row_no")
        )
        self._consumed.append(uploads.select(_FILE_VERSION_KEY))

    def export_csv(self, folder: str) -> None:
        """Export the archive, in ingestion order, to a new folder of CSV files with the same headers as an upload."""
        write_uploads(self.read().orderBy("ingest_seq"), folder)

    def _add(
        self,
        df: DataFrame,
        arrived_at: Column | None,
        file_path: Column | None,
        row_no: Column,
    ) -> None:
        ingest_seq = struct(
            lit(self._rows.version + 1), lit(arrived_at), lit(file_path), row_no
        ).cast(_INGEST_SEQ_TYPE)
        new_rows = deduplicate_observations(
            df.select(*OBSERVATION_COLUMNS, ingest_seq.alias("ingest_seq"))
        )
        if self.exists:
            existing_rows = self._rows.read(self._rows.parts_of(df))
            existing_keys = existing_rows.select(
                *(col(name).alias(f"known_{name}") for name in OBSERVATION_KEY)
            )
            join_condition = [
                col(name).eqNullSafe(col(f"known_{name}")) for name in OBSERVATION_KEY
            ]
            new_rows = new_rows.join(existing_keys, join_condition, "left_anti")
        self._rows.append(new_rows)


@dataclass(frozen=True)
class ObservationReport:
    """The outputs of the observation job."""

    summary: DataFrame
    wind_points: DataFrame


def archive_uploads(
    uploads: UploadFolder, archive_path: str, history: DataFrame | None = None
) -> ObservationArchive:
    """Merge an upload folder into the archive, seeding the archive from ``history`` if it does not exist yet.

    Only new or changed uploads are read. If interrupted, the existing archive stays readable and the next call
    completes the merge. Raises if an observation column is missing from both the archive and every upload.
    """
    archive = ObservationArchive(uploads.spark, archive_path)
    with short_lived_copies(uploads.spark):
        new_uploads = archive.unconsumed(uploads.uploads())
        if archive.exists and new_uploads.isEmpty():
            return archive
        records = split_records(read_lines(new_uploads))
        if not archive.exists:
            history_columns = [] if history is None else history.columns
            require_columns(
                records,
                [name for name in OBSERVATION_COLUMNS if name not in history_columns],
            )
            if history is not None:
                archive.import_history(history)
        archive.merge(new_uploads, records)
    return archive


def run_observations(
    uploads: UploadFolder,
    archive_path: str,
    station_register: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    history: DataFrame | None = None,
) -> ObservationReport:
    """Archive the uploads, then report on the whole archive. Cleaning never modifies the stored data."""
    archive = archive_uploads(uploads, archive_path, history)
    return ObservationReport(
        summary=build_summary_sheet(archive.series_ends(), station_register, limits),
        wind_points=wind_polar_points(archive.read(), station_register, limits),
    )
