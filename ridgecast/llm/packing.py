"""Sequence packing: concatenate all documents into one stream of token ids and split it into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
)

from ridgecast.llm.batches import (
    to_binary_array,
    broadcast,
    sizes_to_offsets,
    sanitize_utf8,
    slice_batches,
)
from ridgecast.llm.encoding import TextEncoder
from ridgecast.sources.workspace import materialise

_ID_BYTES = 4


def concatenate_and_chunk(
    documents: DataFrame, encoder: TextEncoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one boundary record per chunk, the part of a document that falls within a single sequence.

    Each record holds the ``doc_id``, the chunk's ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers. Every document
    ends with ``end_id``, so a null or empty text encodes to that id alone. Documents are concatenated in read order and
    every sequence but the last is full, so a long text spans as many sequences as needed. Duplicate rows and null ids
    are packed like any others, other columns are ignored, and empty input gives empty output.

    The first pass materialises each document's token ids and its offset within its partition. Prefix sums over the
    partition totals then convert that to a global offset, so token ids are never shuffled and no text is encoded twice.
    """
    texts_df = documents.select("doc_id", sanitize_utf8())
    encode = partial(
        _encode_partition, broadcast(documents.sparkSession, encoder), end_id
    )
    schema = f"doc_id {texts_df.dtypes[0][1]}, part int, place bigint, doc_tokens bigint, ids binary"
    encoded_df = materialise(texts_df.mapInArrow(encode, schema), "token-ids")

    # Safe to broadcast: one row per partition is no more than Spark already tracks for scheduling.
    doc_spans_df = encoded_df.join(
        F.broadcast(_compute_partition_offsets(encoded_df)), "part"
    ).withColumns(
        {
            "begin": col("part_start") + col("place"),
            "end": expr("part_start + place + doc_tokens"),
        }
    )
    sequence_ids = expr(
        f"sequence(begin div {sequence_length}, (end - 1) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    global_start = greatest("begin", sequence_start)
    global_end = least("end", sequence_start + sequence_length)
    start = global_start - col("begin")
    length = global_end - global_start
    return doc_spans_df.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        substring(
            "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    chunks_df: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its padded ``ids`` and chunk ``boundaries`` (offset, doc_id, start, length)."""
    boundary = struct("offset", "doc_id", "start", "length").alias("boundary")
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        sequence_length * _ID_BYTES,
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.boundary").alias("boundaries"),
    )


def _encode_partition(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in slice_batches(batches):
        ids, offsets = encoder.value.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "place": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        batch_offset += len(ids)


def _compute_partition_offsets(encoded_df: DataFrame) -> DataFrame:
    totals = (
        encoded_df.groupBy("part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": totals["part"],
            "part_start": sizes_to_offsets(totals["tokens"].to_numpy())[:-1],
        }
    )
    return encoded_df.sparkSession.createDataFrame(
        offsets if len(offsets) else [], "part int, part_start bigint"
    )
