"""Incremental token counting: each document stores a segment tree, so only edited regions are re-encoded.

A leaf is a run of pre-tokens encoded independently of its neighbours (see ``TextEncoder``), so a text's token count is
the sum over its leaves. A tree is stored as two arrays in heap order, ``chars`` and ``tokens``: node 1 is the
root, the children of node ``n`` are ``2n`` and ``2n + 1``, and unused leaves are empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ridgecast.llm.batches import (
    broadcast,
    dictionary_encode,
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from ridgecast.llm.encoding import TextEncoder
from ridgecast.llm.rows import text_or_empty

LEAF_UNITS = 32
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


def count_tokens(
    documents: DataFrame, encoder: TextEncoder, leaf_units: int = LEAF_UNITS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``tree`` and ``n_tokens``. Store the result for use with ``apply_edits``.

    Null text becomes an empty string with no tokens, and longer text gets a deeper tree. Duplicate rows and rows with a
    null id are counted like any others, other columns are dropped, and empty input returns an empty result.
    """
    broadcast_encoder = broadcast(documents.sparkSession, encoder)
    build_udf = make_text_udf(
        lambda texts: _build_trees(broadcast_encoder.value, texts, leaf_units),
        _TREE_TYPE,
    )
    trees = documents.select(
        "doc_id", text_or_empty().alias("text"), build_udf("text").alias("tree")
    )
    return trees.withColumn("n_tokens", _total_tokens())


def apply_edits(
    token_counts: DataFrame,
    edits: Column,
    encoder: TextEncoder,
    leaf_units: int = LEAF_UNITS,
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or an earlier call. The encoder must be the one that produced it.

    ``edits`` is a list of (start, end, replacement) per row. Edits apply sequentially, each to the result of the
    previous one. Positions are zero-based code point offsets with an exclusive end. They are clamped to the text
    bounds, and an end before the start is clamped to the start. A null replacement deletes the range; a null list, edit
    or position is a no-op. Returns the updated ``text``, ``tree`` and ``n_tokens``, along with ``doc_id``,
    ``previous_tokens`` and ``encoded_chars``, the number of characters that were re-encoded.
    """
    broadcast_encoder = broadcast(token_counts.sparkSession, encoder)
    edit_udf = make_text_udf(
        lambda *columns: _edit_trees(broadcast_encoder.value, *columns, leaf_units),
        f"text string, tree {_TREE_TYPE}, encoded_chars bigint",
    )
    edited = token_counts.select(
        "doc_id",
        _total_tokens().alias("previous_tokens"),
        edit_udf("text", "tree", edits.cast(EDITS_TYPE)).alias("new"),
    )
    return edited.select("doc_id", "previous_tokens", "new.*").withColumn(
        "n_tokens", _total_tokens()
    )


class SegmentTree:
    """A document's mutable text and segment tree. ``stale`` holds the leaves whose tokens need recounting."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]) -> None:
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self.stale: set[int] = set()

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace a text range and merge the leaves covering it, plus one character on each side, into one stale leaf.

        The characters on both sides of each boundary of that leaf are unchanged, so no pre-token can cross it.
        """
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first_leaf = self._leaf_at(start - 1)
        last_leaf = self._leaf_at(end)
        size = (
            sum(self.chars[first_leaf : last_leaf + 1])
            - (end - start)
            + len(replacement)
        )
        for leaf in range(first_leaf + 1, last_leaf + 1):
            self._set(leaf, 0, 0)
            self.stale.discard(leaf)
        self._set(first_leaf, size, 0)
        self.stale.add(first_leaf)
        self.text = self.text[:start] + replacement + self.text[end:]

    def text_of(self, leaf: int) -> str:
        start, node = 0, leaf
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return self.text[start : start + self.chars[leaf]]

    def refresh(self, segments: Mapping[int, list[tuple[int, int]]]) -> None:
        """Replace each stale leaf with its (chars, tokens) segments, overflowing into the empty leaves after it.

        A leaf may hold two segments. The tree is rebuilt only if the segments still do not fit.
        """
        fitted = {
            leaf: self._fit(leaf, new_segments)
            for leaf, new_segments in segments.items()
        }
        if all(new_segments is not None for new_segments in fitted.values()):
            for leaf, new_segments in fitted.items():
                for node, (chars, tokens) in enumerate(new_segments, leaf):
                    self._set(node, chars, tokens)
        else:
            leaves = (
                leaf
                for leaf in range(len(self.chars) // 2, len(self.chars))
                if self.chars[leaf]
            )
            self._lay_out(
                segment
                for leaf in leaves
                for segment in segments.get(
                    leaf, [(self.chars[leaf], self.tokens[leaf])]
                )
            )
        self.stale.clear()

    def _fit(
        self, leaf: int, segments: list[tuple[int, int]]
    ) -> list[tuple[int, int]] | None:
        capacity = 1
        while (
            capacity < len(segments)
            and leaf + capacity < len(self.chars)
            and not self.chars[leaf + capacity]
        ):
            capacity += 1
        if len(segments) == capacity + 1:
            return [*segments[:-2], tuple(map(sum, zip(*segments[-2:], strict=True)))]
        return segments if len(segments) <= capacity else None

    def _leaf_at(self, position: int) -> int:
        """Return the leaf containing the character at ``position``, clamped to the text bounds."""
        node = 1
        position = max(min(position, self.chars[1] - 1), 0)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _lay_out(self, segments: Iterable[tuple[int, int]]) -> None:
        leaves = np.array(list(segments)).T
        bounds = np.array([0, leaves.shape[1]])
        self.chars, self.tokens = (
            _compute_subtree_sums(sizes, bounds).values.to_pylist() for sizes in leaves
        )


def _total_tokens() -> Column:
    return col("tree.tokens")[1].cast("bigint")


def _compute_leaf_counts(
    encoder: TextEncoder, texts: pa.Array, leaf_units: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code point and token counts per leaf of ``leaf_units`` units, and each text's leaf offsets."""
    units, unit_bounds = encoder.units(texts)
    codes, distinct_units = dictionary_encode(units)
    num_leaves = -(-np.diff(unit_bounds) // leaf_units)
    leaf_starts = (
        np.repeat(unit_bounds[:-1], num_leaves)
        + concat_ranges(np.zeros_like(num_leaves), num_leaves) * leaf_units
    )
    unit_lengths = (
        pc.utf8_length(distinct_units),
        encoder.unit_ids(distinct_units).value_lengths(),
    )
    chars, tokens = (
        np.add.reduceat(lengths.to_numpy()[codes], leaf_starts)
        for lengths in unit_lengths
    )
    return chars, tokens, sizes_to_offsets(num_leaves)


def _compute_subtree_sums(leaves: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a heap-ordered array of subtree sums for each range of leaves delimited by ``bounds``."""
    num_leaves = np.diff(bounds)
    widths = 1 << np.frexp(np.maximum(num_leaves, 1) - 1)[1]
    tree_indices = sizes_to_parent_indices(2 * widths)
    nodes = concat_ranges(np.zeros_like(widths), 2 * widths)
    depths = np.frexp(np.maximum(nodes, 1))[1] - 1
    spans = widths[tree_indices] >> depths
    starts = (nodes - (1 << depths)) * spans
    prefix_sums = sizes_to_offsets(leaves)
    start_sums, end_sums = (
        prefix_sums[bounds[tree_indices] + np.clip(offset, 0, num_leaves[tree_indices])]
        for offset in (starts, starts + spans)
    )
    return to_list_array(
        (end_sums - start_sums).astype(np.int32), sizes_to_offsets(2 * widths)
    )


def _build_trees(encoder: TextEncoder, texts: pa.Array, leaf_units: int) -> pa.Array:
    chars, tokens, bounds = _compute_leaf_counts(encoder, texts, leaf_units)
    return to_struct_array(
        chars=_compute_subtree_sums(chars, bounds),
        tokens=_compute_subtree_sums(tokens, bounds),
    )


def _edit_trees(
    encoder: TextEncoder,
    texts: pa.Array,
    stored_trees: pa.Array,
    edits: pa.Array,
    leaf_units: int,
) -> pa.Array:
    sums = (
        [array.tolist() for array in field.to_numpy(zero_copy_only=False)]
        for field in stored_trees.flatten()
    )
    trees = [SegmentTree(*args) for args in zip(texts.to_pylist(), *sums, strict=True)]
    for tree, row_edits in zip(trees, edits.to_pylist(), strict=True):
        for edit in filter(None, row_edits or ()):
            if None not in (edit["start"], edit["end"]):
                tree.replace(edit["start"], edit["end"], edit["replacement"] or "")

    stale_regions = pa.array(
        [tree.text_of(leaf) for tree in trees for leaf in tree.stale], pa.string()
    )
    chars, tokens, bounds = _compute_leaf_counts(encoder, stale_regions, leaf_units)
    segments = list(zip(chars.tolist(), tokens.tolist(), strict=True))
    segments_by_region = (
        segments[start:stop]
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    )
    encoded_chars = [sum(tree.chars[leaf] for leaf in tree.stale) for tree in trees]
    for tree in trees:
        tree.refresh({leaf: next(segments_by_region) for leaf in tree.stale})

    sums_type = pa.list_(pa.int32())
    return to_struct_array(
        text=pa.array([tree.text for tree in trees], pa.string()),
        tree=to_struct_array(
            chars=pa.array([tree.chars for tree in trees], sums_type),
            tokens=pa.array([tree.tokens for tree in trees], sums_type),
        ),
        encoded_chars=pa.array(encoded_chars, pa.int64()),
    )
