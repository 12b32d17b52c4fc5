"""List, read and write files by exact name, which Spark's built-in readers and writers do not support."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from ridgecast.sources.workspace import resolve_hadoop_path

LISTING_SCHEMA = "name string, modified_at timestamp_ntz, size bigint"
_READ_AHEAD_BYTES = 64 << 10


def resolve_folder_uri(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Return an Arrow-compatible URI for a folder on a mounted file system, HDFS, S3, GCS or Azure storage."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if create:
        file_system.mkdirs(path)
    return re.sub("^s3[an]:", "s3:", path.toUri().toASCIIString())


class TaskFolder:
    """Provides access to a shared folder from within a Spark task."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = FileSystem.from_uri(uri)

    def listing(self, recursive: bool = False) -> pa.Table:
        """List files as a ``LISTING_SCHEMA`` table, with names relative to the folder and timestamps in UTC."""
        entries = self._file_system.get_file_info(
            FileSelector(self._root, recursive=recursive)
        )
        files = [entry for entry in entries if entry.is_file]
        return pa.table(
            {
                "name": pa.array(
                    [file.path.removeprefix(self._root).lstrip("/") for file in files],
                    pa.string(),
                ),
                "modified_at": pa.array(
                    [(file.mtime_ns or 0) // 1_000 for file in files],
                    pa.timestamp("us"),
                ),
                "size": pa.array([file.size for file in files], pa.int64()),
            }
        )

    def read_lines(self, name: str, start: int, stop: int, size: int) -> bytes:
        """Read whole lines that begin in the byte range ``[start, stop)``, within the file's first ``size`` bytes."""
        with self._file_system.open_input_file(f"{self._root}/{name}") as file:
            file.seek(max(start - 1, 0))
            data = file.read(min(stop, size) - file.tell())
            chunks = [data.partition(b"\n")[2] if start else data]
            while chunks[-1] and not chunks[-1].endswith(b"\n"):
                remainder, newline, _ = file.read(
                    min(_READ_AHEAD_BYTES, size - file.tell())
                ).partition(b"\n")
                chunks.append(remainder + newline)
        return b"".join(chunks)

    def write(self, name: str, content: pa.Buffer | memoryview) -> None:
        """Write a file atomically, so an interrupted or retried task cannot leave it partially written."""
        if subfolder := posixpath.dirname(name):
            self._file_system.create_dir(f"{self._root}/{subfolder}")
        temp_path = f"{self._root}/.{uuid4().hex}"
        with self._file_system.open_output_stream(temp_path) as output:
            output.write(content)
        self._file_system.move(temp_path, f"{self._root}/{name}")


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's text ``content`` to the file ``name`` in ``folder``, directly from the executors."""
    uri = resolve_folder_uri(files_df.sparkSession, folder, create=True)
    written_df = files_df.select("name", "content").mapInArrow(
        lambda batches: _write_batches(batches, uri), "name string"
    )
    written_df.write.format("noop").mode("append").save()


def _write_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"], strict=True):
            folder.write(name.as_py(), content.as_buffer())
        yield batch.select(["name"])
