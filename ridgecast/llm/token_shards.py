"""Write token ids to binary training shards, using best-fit packing to avoid unnecessary document splits.

Implements the method from Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_hexdigest

from ridgecast.llm.batches import (
    broadcast,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    sanitize_utf8,
    slice_batches,
)
from ridgecast.llm.encoding import TextEncoder
from ridgecast.sources.files import TaskFolder, resolve_folder_uri

_INDEX_SCHEMA = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, shard string, row bigint, offset bigint"


@dataclass(frozen=True)
class ShardLayout:
    """Layout of independently packed shards: ``sequence_length`` ids per row and about ``shard_tokens`` per shard."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    shard_tokens: int = 1 << 23


def write_token_shards(
    documents: DataFrame, output_dir: str, encoder: TextEncoder, layout: ShardLayout
) -> DataFrame:
    """Tokenize and pack documents into shards in a new directory, and return the chunk index.

    Each document is terminated by ``end_id``; null or empty text yields only that token. Documents that fit in a row
    are never split. Longer ones are chunked into full rows plus a remainder, without truncation. Each task packs its
    own partition, so there is no shuffle. Shards are NumPy archives in ``output_dir/shards`` containing:

    - ``input_ids``: the matrix of right-padded rows;
    - ``position_ids``: the same shape, restarting at 0 for each chunk, and 0 for padding;
    - ``cu_seqlens``: each row's cumulative chunk lengths, starting at 0, concatenated in row order;
    - ``row_splits``: each row's start offset in ``cu_seqlens``, followed by the final end offset.

    The index is a Parquet table in ``output_dir/index``. It records each chunk's ``doc_id``, its ``start`` and
    ``length`` within the document's ``doc_tokens`` ids, its ``ids_crc32`` checksum (over little-endian 32-bit ids),
    and its ``shard``, ``row`` and ``offset``. Only indexed shards are valid: a failed task may leave an orphaned
    shard, but never a partially written one.

    Duplicate rows and rows with a null id are packed normally. Chunks of equal length are placed in input order.
    Other columns are ignored. Empty input produces no shards and an empty index.
    """
    spark = documents.sparkSession
    text_df = documents.select("doc_id", sanitize_utf8())
    write_partition = partial(
        _write_shards,
        broadcast(spark, encoder),
        layout,
        resolve_folder_uri(spark, f"{output_dir}/shards", True),
    )
    index_df = text_df.mapInArrow(
        write_partition, f"doc_id {text_df.dtypes[0][1]}, {_INDEX_SCHEMA}"
    )
    index_df.write.parquet(f"{output_dir}/index")
    return spark.read.schema(index_df.schema).parquet(f"{output_dir}/index")


class RowCapacityIndex:
    """Index of rows by remaining capacity, backed by a segment tree for best-fit lookups in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, remaining: int) -> None:
        self._rows[remaining].append(row)
        self._update(remaining)

    def take(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fitting row for ``required`` tokens and return ``(row, remaining)``, or None if none fits."""
        if self._most_room[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < required)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_room[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's row and offset using best-fit decreasing bin packing."""
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_rows = RowCapacityIndex(capacity)
    num_rows = 0
    for chunk_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, remaining = open_rows.take(lengths[chunk_index]) or (num_rows, capacity)
        num_rows = max(num_rows, row + 1)
        rows[chunk_index], offsets[chunk_index] = row, capacity - remaining
        open_rows.add(row, remaining - lengths[chunk_index])
    return rows, offsets


def _write_shards(
    encoder: Broadcast, layout: ShardLayout, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    seq_len = layout.sequence_length
    for shard_index, (doc_ids, token_ids, doc_tokens) in enumerate(
        _encode_shard_groups(encoder.value, layout, batches)
    ):
        chunk_counts = -(-doc_tokens // seq_len)
        doc_indices = sizes_to_parent_indices(chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * seq_len
        lengths = np.minimum(doc_tokens[doc_indices] - starts, seq_len)
        rows, offsets = best_fit_decreasing(lengths.tolist(), seq_len)
        chunks = np.split(token_ids, sizes_to_offsets(lengths)[1:-1])

        content = _serialize_npz(_build_shard_arrays(chunks, rows, offsets, layout))
        shard_name = f"{TaskContext.get().partitionId():06d}-{shard_index:03d}-{xxh3_64_hexdigest(content)}.npz"
        folder.write(shard_name, content)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids_crc32": [zlib.crc32(chunk.astype("<u4")) for chunk in chunks],
                "doc_tokens": doc_tokens[doc_indices],
                "shard": pa.repeat(shard_name, len(chunks)),
                "row": rows,
                "offset": offsets,
            }
        )


def _encode_shard_groups(
    encoder: TextEncoder, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize documents and yield ``(doc_ids, token_ids, lengths)`` in roughly shard-sized groups."""
    token_dtype = np.min_scalar_type(
        max(encoder.vocabulary_size - 1, layout.end_id, layout.pad_id)
    )
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    for batch in slice_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"], layout.end_id)
        buffer.append(
            (
                batch["doc_id"].take(np.arange(len(batch))),
                token_ids.astype(token_dtype),
                np.diff(offsets),
            )
        )
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= layout.shard_tokens:
            yield flush()
    if buffer:
        yield flush()


def _build_shard_arrays(
    chunks: Sequence[np.ndarray],
    rows: np.ndarray,
    offsets: np.ndarray,
    layout: ShardLayout,
) -> dict[str, np.ndarray]:
    positions = np.arange(
        layout.sequence_length, dtype=np.min_scalar_type(layout.sequence_length)
    )
    input_ids = np.full(
        (rows.max() + 1, layout.sequence_length), layout.pad_id, chunks[0].dtype
    )
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    boundaries = [[0] for _ in input_ids]
    for chunk, row, offset in zip(chunks, rows.tolist(), offsets.tolist(), strict=True):
        input_ids[row, offset : offset + len(chunk)] = chunk
        position_ids[row, offset : offset + len(chunk)] = positions[: len(chunk)]
        boundaries[row].append(offset + len(chunk))
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": np.array(
            [end for row in boundaries for end in sorted(row)], np.int32
        ),
        "row_splits": sizes_to_offsets(np.array([len(row) for row in boundaries])),
    }


def _serialize_npz(arrays: dict[str, np.ndarray]) -> memoryview:
    """Serialize arrays to ``.npz`` without timestamps. ``input_ids`` is stored raw; the rest compresses very well."""
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, values in arrays.items():
            entry = ZipInfo(f"{name}.npy")
            entry.compress_type = ZIP_STORED if name == "input_ids" else ZIP_DEFLATED
            with archive.open(entry, "w", force_zip64=True) as member:
                np.save(member, values)
    return buffer.getbuffer()
