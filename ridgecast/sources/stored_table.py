"""Versioned Parquet tables with snapshot isolation for readers.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses data. Each change is
therefore written to a new folder and committed by renaming a small manifest, which lists the active
folders, into place. A table supports one writer at a time. Files are never deleted.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, hour, lit, to_date
from pyspark.sql.types import StructType

from ridgecast.sources.workspace import resolve_hadoop_path

Partitions = Collection[str] | None
Reducer = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
# Once a partition has this many folders of one generation, they are compacted into one next-generation folder.
_FOLDERS_PER_GENERATION = 32
_COMPACTION_MARKER = "g"


def partition_by_day(time: Column | str) -> Column:
    """Return a daily partition expression, so that a load reads and rewrites only the affected days."""
    return coalesce(to_date(time).cast("string"), lit("undated"))


def partition_by_hour(time: str) -> Column:
    """Return an hourly partition expression, for tables where every load looks up existing rows by timestamp."""
    return concat_ws("T", partition_by_day(time), hour(time))


class AppendResult(NamedTuple):
    """The appended rows as stored, and the partitions they were written to."""

    rows: DataFrame
    parts: list[str]


@dataclass
class _Manifest:
    version: int = 0
    batch_id: int = -1
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)

    def holds(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.batch_id

    def folders_of(self, parts: Partitions) -> list[str]:
        return [
            folder
            for part in (self.folders if parts is None else parts)
            for folder in self.folders.get(part, [])
        ]

    def scattered(self) -> dict[int, list[str]]:
        """Return the folders that are due for compaction, grouped by generation."""
        folder_groups = defaultdict(list)
        folders_to_compact = defaultdict(list)
        for part, paths in self.folders.items():
            for folder in paths:
                folder_groups[
                    part, folder.partition("/")[0].count(_COMPACTION_MARKER)
                ].append(folder)
        for (_, generation), paths in folder_groups.items():
            if len(paths) >= _FOLDERS_PER_GENERATION:
                folders_to_compact[generation] += paths
        return folders_to_compact


class StoredTable:
    """A table at ``path``, optionally partitioned with ``partition_by_day`` or ``partition_by_hour``.

    The partition must be derived from the table's key. With a ``schema``, the table reads as empty before its first
    load. Writes accept an optional ``batch_id``, which must increase with each call. Batches that are already
    committed are skipped, so a stream can safely retry its last batch.

    With ``resolve``, the table is a merge-on-read change log: appends write only the new rows, and reads apply
    ``resolve`` to all entries. Resolving a subset of entries first must not change the result. ``order`` names the
    column that each file is sorted by, so filters on that column can skip most of the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        schema: str | None = None,
        *,
        resolve: Reducer | None = None,
        order: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._part = part
        self._schema = schema
        self._resolve = resolve
        self._order = order
        self._file_system, self._root = resolve_hadoop_path(spark, path)

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._manifest().version

    @property
    def last_batch(self) -> int:
        """The highest committed ``batch_id``, or -1 if there is none."""
        return self._manifest().batch_id

    def read(self, parts: Partitions = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits don't affect the result."""
        manifest = self._manifest()
        return self._read(manifest, manifest.folders_of(parts))

    def read_after(self, version: int) -> DataFrame:
        """Read the rows added after ``version``, plus any older rows that have been rewritten since."""
        manifest = self._manifest()
        newer_folders = [
            folder
            for folder in manifest.folders_of(None)
            if int(folder.partition("-")[0]) > version
        ]
        return self._read(manifest, newer_folders)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``: one per calendar day or hour, regardless of row count."""
        return (
            [""]
            if self._part is None
            else [row[0] for row in rows.select(self._part).distinct().collect()]
        )

    def overwrite(
        self, rows: DataFrame, parts: Partitions = None, *, batch_id: int | None = None
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table, with ``rows`` and return the stored rows."""
        manifest = self._manifest()
        if manifest.holds(batch_id):
            return self.read(parts)
        return self._commit(manifest, rows, manifest.folders_of(parts), batch_id).rows

    def append(
        self, rows: DataFrame, *, batch_id: int | None = None, rebalance: bool = True
    ) -> AppendResult:
        """Append rows, first compacting small folders if the table is partitioned or a change log.

        Compaction is tiered: a compacted folder is rewritten only once enough folders of its generation accumulate.
        The number of rewrites per row therefore grows logarithmically with the number of loads into its partition.

        Disabling ``rebalance`` skips the shuffle, which suits evenly sized tasks that each touch few partitions.
        """
        manifest = self._manifest()
        if manifest.holds(batch_id):
            return AppendResult(rows, self.parts_of(rows))
        if self._part is not None or self._resolve:
            for generation, folders in manifest.scattered().items():
                self._commit(
                    manifest,
                    self._read(manifest, folders),
                    folders,
                    generation=generation + 1,
                )
                manifest = self._manifest()
        return self._commit(manifest, rows, batch_id=batch_id, rebalance=rebalance)

    def merge(
        self, rows: DataFrame, reducer: Reducer, *, batch_id: int | None = None
    ) -> None:
        """Merge ``rows`` into their partitions by applying ``reducer`` to the union of existing and new rows."""
        if self.version:
            parts = self.parts_of(rows)
            self.overwrite(
                reducer(self.read(parts).unionByName(rows)), parts, batch_id=batch_id
            )
        else:
            self.overwrite(reducer(rows), batch_id=batch_id)

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        parts: Partitions = None,
        *,
        batch_id: int | None = None,
    ) -> None:
        """Replace all rows matching ``keys_df`` with ``rows``. Keys without a replacement row are deleted."""
        if self.version:
            parts = self.parts_of(keys_df) if parts is None else parts
            rows = rows.unionByName(
                self.read(parts).join(keys_df, keys_df.columns, "left_anti")
            )
        self.overwrite(rows, parts, batch_id=batch_id)

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference, for cleanup by the owner's retention policy."""
        active_folders = {
            folder.split("/")[0] for folder in self._manifest().folders_of(None)
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._names_in("data")
            if name not in active_folders
        ]

    def _read(self, manifest: _Manifest, folders: Iterable[str]) -> DataFrame:
        if not manifest.version and self._schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = (
            StructType.fromJson(manifest.schema) if manifest.version else self._schema
        )
        entries_df = self._read_folders(schema, folders)
        return self._resolve(entries_df) if self._resolve else entries_df

    def _read_folders(
        self, schema: StructType | str, folders: Iterable[str]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _commit(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        replaced: Collection[str] = (),
        batch_id: int | None = None,
        generation: int = 0,
        rebalance: bool = True,
    ) -> AppendResult:
        version, replaced = manifest.version + 1, set(replaced)
        new_folders = self._write(
            rows,
            f"{version:010d}-{uuid4().hex}{_COMPACTION_MARKER * generation}",
            rebalance,
        )
        retained = {
            part: [path for path in paths if path not in replaced]
            for part, paths in manifest.folders.items()
        }
        folders = {part: paths for part, paths in retained.items() if paths}
        for part, folder in new_folders.items():
            folders.setdefault(part, []).append(folder)
        last_batch_id = manifest.batch_id if batch_id is None else batch_id
        self._publish(
            _Manifest(version, last_batch_id, rows.schema.jsonValue(), folders)
        )
        return AppendResult(
            self._read_folders(rows.schema, new_folders.values()), list(new_folders)
        )

    def _write(
        self, rows: DataFrame, commit_folder: str, rebalance: bool
    ) -> dict[str, str]:
        if self._part is None:
            rows.write.parquet(f"{self.path}/data/{commit_folder}")
            return {"": commit_folder}
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._part)
        if rebalance:
            # Rebalancing splits large partitions across tasks and coalesces small ones into fewer files.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        if self._order:
            partitioned_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, self._order
            )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/data/{commit_folder}"
        )
        names = [
            name
            for name in self._names_in(f"data/{commit_folder}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {name.partition("=")[2]: f"{commit_folder}/{name}" for name in names}

    def _publish(self, manifest: _Manifest) -> None:
        temp_path = self._root.suffix(f"/manifests/{uuid4().hex}.draft")
        final_path = self._manifest_path(manifest.version)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(manifest)).encode())
        finally:
            stream.close()
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"another writer has changed {self.path}; run this load again"
            )

    def _manifest(self) -> _Manifest:
        # Versions are contiguous, so exponential search finds the latest without listing every manifest.
        version, stride = 0, 1
        while stride:
            if self._file_system.exists(self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return _Manifest()
        stream = self._file_system.open(self._manifest_path(version))
        try:
            return _Manifest(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _manifest_path(self, version: int) -> JavaObject:
        return self._root.suffix(f"/manifests/{version:010d}.json")

    def _names_in(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._root.suffix(f"/{folder}"))
        ]
