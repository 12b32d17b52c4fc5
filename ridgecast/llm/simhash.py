"""SimHash near-duplicate detection, using the anchor points of a covering code to generate candidate pairs.

The search follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ridgecast.llm.batches import (
    balanced_slices,
    sizes_to_parent_indices,
    concat_ranges,
    make_text_udf,
)
from ridgecast.llm.rows import document_key, lookup_documents
from ridgecast.llm.words import Words
from ridgecast.operators.graph import connected_components
from ridgecast.operators.keyed import lookup
from ridgecast.sources.workspace import materialise, short_lived_copies

_SEED = 42
_MAX_PATTERNS = 1_000_000
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class AnchorSearch:
    """Candidate generation for fingerprints within Hamming distance ``max_distance``.

    The anchors are the codewords of a Hamming code lengthened by one free bit, which has covering radius 1: each bit
    string has a *home* anchor within one bit. A fingerprint is replicated to every anchor within that radius plus the
    threshold, so it is compared with each of its neighbours at that neighbour's home anchor.

    On all 64 bits, this takes about 10,600 copies at distance 3. However, two neighbours differ by at most
    ``max_distance // parts`` bits in one of ``parts`` equal parts, so the code is applied to each part with that
    threshold. Two halves need 33 copies and have 2**27 anchors each. Neither approach misses a matching pair.

    To handle skew, an anchor with more than ``tile_rows`` rows is split into tiles that different tasks compare.
    """

    max_distance: int = 3
    parts: int = 2
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if self.parts not in (1, 2, 4, 8):
            raise ValueError("parts must be 1, 2, 4 or 8")
        if self.ball_size > _MAX_PATTERNS:
            raise ValueError(
                f"a distance of {self.max_distance} needs more than {self.parts} parts"
            )

    @property
    def width(self) -> int:
        return 64 // self.parts

    @property
    def reach(self) -> int:
        """The search radius: the covering radius plus the per-part distance threshold."""
        return 1 + self.max_distance // self.parts

    @property
    def ball_size(self) -> int:
        """The number of bit strings within the search radius of one anchor."""
        return sum(comb(self.width, weight) for weight in range(self.reach + 1))

    def split(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each ``fingerprint`` into one row per ``part``, with that part's ``bits``."""
        shifted = (
            shiftleft("fingerprint", part * self.width) for part in range(self.parts)
        )
        parts = array(
            *(shiftrightunsigned(value, 64 - self.width) for value in shifted)
        )
        return fingerprints.select(
            "fingerprint", posexplode(parts).alias("part", "bits")
        )

    def replicate(self, bit_strings: DataFrame) -> DataFrame:
        """Replicate each row to every ``anchor`` within the search radius of its ``bits``, flagging its ``home``.

        A bit string's syndrome is the XOR of the positions of its set bits, and anchors have syndrome 0. A flip mask
        therefore yields an anchor if and only if it has the same syndrome as the bit string.
        """
        flips = [
            positions
            for weight in range(self.reach + 1)
            for positions in combinations(range(self.width), weight)
        ]
        patterns = pa.table(
            {
                "syndrome": [reduce(xor, positions, 0) for positions in flips],
                "flip": np.array(
                    [
                        sum(1 << position for position in positions)
                        for positions in flips
                    ],
                    np.uint64,
                ).view(np.int64),
                "home": [
                    len(positions) <= 1 and positions != (0,) for positions in flips
                ],
            }
        )
        with_patterns = bit_strings.withColumn("syndrome", self._syndrome()).join(
            broadcast(bit_strings.sparkSession.createDataFrame(patterns)), "syndrome"
        )
        return with_patterns.select(
            *bit_strings.columns,
            col("bits").bitwiseXOR(col("flip")).alias("anchor"),
            "home",
        )

    def _syndrome(self) -> Column:
        syndrome = lit(0)
        for bit in range(self.width.bit_length() - 1):
            parity_mask = np.uint64(
                sum(
                    1 << position
                    for position in range(self.width)
                    if position >> bit & 1
                )
            )
            syndrome += (
                bit_count(col("bits").bitwiseAND(int(parity_mask.view(np.int64))))
                % 2
                * (1 << bit)
            )
        return syndrome


def compute_simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Return the text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Text with fewer than ``shingle_size`` words forms one
    shingle. Null text and text without words have fingerprint 0.
    """
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_size), "bigint"
    )(text)


def find_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, search: AnchorSearch = AnchorSearch()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts without words are matched like any others. A component containing only null ids has a null id.
    Long text is not truncated, duplicate rows are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    with short_lived_copies(documents.sparkSession):
        members = _assign_components(documents, col("doc_id"), shingle_size, search)
        component_ids = members.groupBy("root").agg(
            F.min("member").alias("component_id")
        )
        with_component_ids = lookup(
            members, component_ids, ["root"], spread_by="member"
        )
        return materialise(
            with_component_ids.select(
                col("member").alias("doc_id"), "fingerprint", "component_id"
            ),
            "near-duplicates",
            keep=True,
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, search: AnchorSearch = AnchorSearch()
) -> DataFrame:
    """Keep exactly one row per component, with all columns: the one with the lowest ``doc_id``. Null ids sort last."""
    with short_lived_copies(documents.sparkSession):
        members = _assign_components(documents, document_key(), shingle_size, search)
        retained_keys = members.groupBy("root").agg(F.min("member").alias("address"))
        return lookup_documents(
            documents,
            materialise(retained_keys.select("address"), "kept-documents", keep=True),
        )


def find_spanning_edges(fingerprints: DataFrame, search: AnchorSearch) -> DataFrame:
    """Return edges ``a``-``b`` between distinct ``fingerprint`` values that span each near-duplicate component.

    Each anchor emits at most one edge per fingerprint, regardless of how many matching pairs it has.
    """
    bit_strings = search.split(fingerprints)
    # Skip low-frequency values when detecting skew: even combined, they cannot fill more than one tile.
    frequent_values = (
        bit_strings.groupBy("part", "bits")
        .count()
        .filter(col("count") > search.tile_rows // search.ball_size)
    )
    required_grid_size = ceil(F.sum("count") / search.tile_rows).alias("sides")
    skewed_anchors = materialise(
        search.replicate(frequent_values)
        .groupBy("part", "anchor")
        .agg(required_grid_size)
        .filter("sides > 1"),
        "crowds",
    )
    replicas = lookup(
        search.replicate(bit_strings),
        skewed_anchors,
        ["part", "anchor"],
        spread_by="fingerprint",
        how="left",
    )

    # Tiles form a square grid. A fingerprint is copied to one full column; at its home anchor it also probes one full row.
    grid_size = coalesce("sides", lit(1))
    salt = pmod(xxhash64("fingerprint"), grid_size)
    column_tiles = sequence(salt, grid_size * grid_size - 1, grid_size)
    row_tiles = sequence(salt * grid_size, salt * grid_size + grid_size - 1)
    tiles = when(
        col("home") & (grid_size > 1), array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    buckets = replicas.withColumn("tile", explode(tiles)).select(
        xxhash64("part", "anchor", "tile").alias("meeting"),
        "fingerprint",
        (col("home") & (floor(col("tile") / grid_size) == salt)).alias("hosts"),
    )
    sorted_buckets = buckets.repartition("meeting").sortWithinPartitions("meeting")
    return sorted_buckets.mapInArrow(
        partial(_compare_candidates, max_distance=search.max_distance),
        "a bigint, b bigint",
    )


def _assign_components(
    documents: DataFrame, member_key: Column, shingle_size: int, search: AnchorSearch
) -> DataFrame:
    """Return each row's ``member`` key, its ``fingerprint`` and the ``root`` of its connected component."""
    hashed = documents.select(
        member_key.alias("member"),
        compute_simhash("text", shingle_size).alias("fingerprint"),
    )
    members = materialise(hashed, "fingerprints")
    roots = connected_components(
        find_spanning_edges(members.select("fingerprint").distinct(), search)
    )
    with_roots = lookup(
        members,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "member",
        how="left",
    )
    return materialise(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "members"
    )


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> pa.Array:
    words = Words.of(texts)
    widths = np.minimum(words.counts, shingle_size)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    data = words.data.tobytes()
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )

    # Count set bits one byte at a time: multiply the histogram of byte values by each value's bit pattern.
    bin_offsets = sizes_to_parent_indices(shingle_counts) * 256
    bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _compare_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's probe rows (``hosts``) with all its rows and link fingerprints to their component's minimum."""
    for batch in _align_batches_to_buckets(batches):
        bucket_ids, fingerprints, probes = (
            np.asarray(column) for column in batch.columns
        )
        probes = np.flatnonzero(probes)
        bucket_starts = np.searchsorted(bucket_ids, bucket_ids[probes])
        bucket_sizes = (
            np.searchsorted(bucket_ids, bucket_ids[probes], side="right")
            - bucket_starts
        )
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for chunk in balanced_slices(bucket_sizes, _COMPARISON_BATCH_SIZE):
            left = np.repeat(probes[chunk], bucket_sizes[chunk])
            right = concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_components(
                roots, nodes[left[is_match]], nodes[right[is_match]]
            )
        is_non_root = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket id (``meeting``) so that no bucket is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bucket_ids = batch["meeting"].to_numpy()
        last_bucket_start = int(np.searchsorted(bucket_ids, bucket_ids[-1]))
        yield batch[:last_bucket_start]
        pending = [batch[last_bucket_start:]]
    yield from pending


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges ``left``-``right`` and return each node's root, the minimum node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
