"""Source for the landing folder where stations upload their CSV files.

Stations choose their own file names. Spark's readers skip names that start with a dot or an underscore and fail on
some others, so tasks list and read the folder through Arrow. This also exposes the listing as a DataFrame, which can
be joined against the already ingested files before any content is read.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, split

from ridgecast.operators.keyed import spread
from ridgecast.operators.observations.parsing import (
    is_upload,
    parse_observations,
    require_columns,
    split_records,
)
from ridgecast.schemas import OBSERVATION_COLUMNS, OBSERVATION_HEADERS
from ridgecast.sources.files import LISTING_SCHEMA, TaskFolder, resolve_folder_uri
from ridgecast.sources.lists import CSV_DIALECT

_BLOCK_BYTES = 4 << 20
_BLOCK_COLUMNS = ["file_path", "modified_at", "block"]


@dataclass(frozen=True)
class UploadFolder:
    """Reads uploads: all files directly under ``path`` that end in ``.csv``, regardless of the rest of the name.

    Copying files resets their modification times. For a copied folder, ``originals`` maps each file ``name`` to its
    original ``file_path`` and ``modified_at``.
    """

    spark: SparkSession
    path: str
    originals: DataFrame | None = None

    def scan(self) -> DataFrame:
        """Parse all uploads into one typed DataFrame. Raise if an observation column is missing from every file."""
        records = split_records(self.lines())
        require_columns(records)
        return parse_observations(records)

    def lines(self) -> DataFrame:
        """Read the lines of all uploads with ``read_lines``."""
        return read_lines(self.uploads())

    def uploads(self) -> DataFrame:
        """List each upload's ``file_path``, ``modified_at`` and ``size``, plus the ``folder`` and ``name`` to read."""
        return self._list(self.spark.range(0, 1, 1, 1)).filter(
            is_upload(col("file_path"))
        )

    def watch(self) -> DataFrame:
        """Return a stream in which each micro-batch is a full snapshot of ``uploads``, regardless of file age."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return self._list(ticks).filter(is_upload(col("file_path")))

    def files(self) -> DataFrame:
        """Recursively list the ``file_path`` of every file, including files that are not uploads."""
        return self._list(self.spark.range(0, 1, 1, 1), recursive=True).select(
            "file_path"
        )

    def _list(self, trigger_df: DataFrame, recursive: bool = False) -> DataFrame:
        uri = resolve_folder_uri(self.spark, self.path)
        listing = trigger_df.mapInArrow(
            partial(_list_folder, uri, recursive), LISTING_SCHEMA
        ).withColumn("folder", lit(uri))
        if self.originals is None:
            return listing.withColumn("file_path", col("name"))
        return listing.drop("modified_at").join(self.originals, "name")


def read_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per ``line`` of the listed uploads, with ``file_path``, ``modified_at`` and ``block`` offset.

    Large files are split across tasks. Data appended to a file after it was listed is left for the next read.
    """
    block_bytes = min(
        uploads.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        _BLOCK_BYTES,
    )
    offsets = sequence(lit(0), col("size") - 1, lit(block_bytes))
    blocks = spread(
        uploads.filter("size > 0").withColumn("block", explode(offsets)),
        "name",
        "block",
    )
    read_blocks = partial(_read_blocks, block_bytes)
    contents = blocks.mapInArrow(
        read_blocks,
        "file_path string, modified_at timestamp_ntz, block bigint, content binary",
    )
    return contents.select(
        *_BLOCK_COLUMNS,
        explode(split(col("content").cast("string"), "\n")).alias("line"),
    )


def write_uploads(observations: DataFrame, folder: str) -> None:
    """Write observations to a new folder in the upload CSV format, so ``UploadFolder`` can read them back."""
    renamed_df = observations.select(OBSERVATION_COLUMNS).toDF(
        *OBSERVATION_HEADERS.values()
    )
    renamed_df.write.options(**CSV_DIALECT).csv(folder, header=True)


def _list_folder(
    uri: str, recursive: bool, ticks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if sum(map(len, ticks)):
        yield from TaskFolder(uri).listing(recursive).to_batches(10_000)


def _read_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_folder = cache(TaskFolder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for blocks_read, block in enumerate(
            batch.select(["folder", "name", "block", "size"]).to_pylist(), start=1
        ):
            offset = block["block"]
            data = open_folder(block["folder"]).read_lines(
                block["name"], offset, offset + block_bytes, block["size"]
            )
            contents.append(data if offset else data.removeprefix(BOM_UTF8))
            buffered_bytes += len(data)
            if buffered_bytes >= _BLOCK_BYTES or blocks_read == len(batch):
                block_metadata = batch[
                    blocks_read - len(contents) : blocks_read
                ].select(_BLOCK_COLUMNS)
                yield block_metadata.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
