"""Helpers for running vectorised code over a text column, in slices that fit in task memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

T = TypeVar("T")

SLICE_BYTES = 6 << 20


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build a UDF that calls ``func`` on slices of its input columns, passed as Arrow arrays.

    The first column holds text and is cleaned with ``sanitize_utf8``. A text is never split across slices.
    """

    @arrow_udf(result_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slice_by_bytes(columns[0])
            ]
        )

    return lambda text, *other_columns: apply_in_slices(
        sanitize_utf8(text), *other_columns
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split a partition's non-empty record batches by applying ``slice_by_bytes`` to ``column``."""
    return (
        batch[row_slice]
        for batch in filter(len, batches)
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of whole texts, each holding up to roughly ``max_bytes`` bytes."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return contiguous slices of similar total size. None exceeds ``max_size`` by more than its last element."""
    offsets = sizes_to_offsets(sizes)
    total_size = max(int(offsets[-1]), 1)
    slice_ids = offsets[:-1] * -(-total_size // max_size) // total_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object and its code with cloudpickle. Workers reuse their copy, and any cache in it, across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    data = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each string's dictionary index, and the dictionary of distinct strings."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())


def index_in(strings: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each string's index in ``value_set``, or -1 if it is not found."""
    return pc.index_in(strings, value_set=value_set).fill_null(-1).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
