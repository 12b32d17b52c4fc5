"""Detect and remove benchmark-contaminated training documents, using suffix arrays over the training text.

Documents are grouped into shards of a few megabytes, and each shard's suffix array is built in the task that reads it.
Every suffix of every benchmark item is searched in every shard, so the training text is never shuffled. Words are
sequences of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Positions are 0-based word offsets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from ridgecast.llm.batches import (
    broadcast,
    index_in,
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from ridgecast.llm.rows import text_digest
from ridgecast.llm.suffix_array import SuffixMatches, SuffixArray
from ridgecast.llm.words import ALPHANUMERIC, Words
from ridgecast.operators.keyed import lookup, top_n_per_key
from ridgecast.sources.workspace import materialise

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
_MATCHES_TYPE = (
    "array<struct<start: bigint, length: bigint, item_id: {id}, item_start: bigint>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word n-gram overlap between each document and the ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Returns one row per input
    row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), the distinct matching ``item_ids``, and
    ``matches``: the maximal exact matches, each with its ``start``, ``length`` and one source ``item_id`` and
    ``item_start``. A null text or item has no words. Items with a null id are searched but omitted from ``item_ids``.
    A match found in several items is attributed to the lowest id. Texts are never truncated, duplicate rows are
    preserved, and other columns are ignored. Empty input produces no rows, and an empty benchmark produces no matches.

    The benchmark is broadcast in blocks of about ``block_bytes``, each of which requires a pass over the documents.
    """
    results = _search_documents(
        documents, col("doc_id"), benchmark, window, block_bytes
    )
    return results.select(
        col("carried").alias("doc_id"),
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        "item_ids",
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the input rows, with all their columns, for which ``find_contamination`` finds no matches."""
    results = _search_documents(documents, struct("*"), benchmark, window, block_bytes)
    return results.filter(size("matches") == 0).select("carried.*")


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``length`` of the longest exact match for each ``item_id`` that shares a word with the documents.

    ``item_start``, ``doc_id`` and ``start`` locate one match of that length.
    """
    result_type = _MATCHES_TYPE.format(id=dict(benchmark.dtypes)["item_id"])
    search_columns = _build_block_searches(
        benchmark, block_bytes, _find_longest_matches_in_shard, result_type
    )
    shard_matches = reduce(
        DataFrame.unionByName,
        (documents.select("doc_id", inline(column)) for column in search_columns),
    )
    longest_matches = top_n_per_key(
        shard_matches, ["item_id"], [desc("length"), "doc_id", "start", "item_start"], 1
    )
    return longest_matches.select("item_id", "length", "item_start", "doc_id", "start")


class _BenchmarkBlock:
    """A block of benchmark items. Words are indexed consecutively across items, and each starts one query suffix."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Words.of(table["text"].combine_chunks(), ALPHANUMERIC)
        self.ids = table["item_id"].combine_chunks()
        self.bounds = words.bounds
        self.item_at = sizes_to_parent_indices(words.counts)
        self.longest = int(words.counts.max(initial=0))
        self._codes, self._vocabulary = words.coded()

    def search(self, shard: SuffixArray) -> Iterator[SuffixMatches]:
        return shard.search(
            index_in(self._vocabulary, shard.vocabulary)[self._codes],
            self.bounds[1:][self.item_at],
        )

    def matches(
        self,
        shard: SuffixArray,
        positions: np.ndarray,
        lengths: np.ndarray,
        suffixes: np.ndarray,
    ) -> pa.Array:
        """Build the list of matches for each text in the shard. ``positions`` must be in ascending order."""
        text_indices = shard.text_at[positions]
        item_indices = self.item_at[suffixes]
        records = to_struct_array(
            start=positions - shard.text_starts[text_indices],
            length=lengths,
            item_id=self.ids.take(item_indices),
            item_start=suffixes - self.bounds[item_indices],
        )
        return to_list_array(
            records,
            np.searchsorted(text_indices, np.arange(len(shard.text_starts) + 1)),
        )


def _search_documents(
    documents: DataFrame,
    passthrough: Column,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return each document's ``passthrough`` (as ``carried``), ``n_words``, ``item_ids`` and ``matches`` across all blocks."""
    id_type = dict(benchmark.dtypes)["item_id"]
    result_type = f"n_words bigint, item_ids array<{id_type}>, matches {_MATCHES_TYPE.format(id=id_type)}"
    search_columns = _build_block_searches(
        benchmark,
        block_bytes,
        partial(_find_window_matches_in_shard, window=window),
        result_type,
    )
    digest = text_digest().alias("digest")
    results = documents.select(
        passthrough.alias("carried"), digest, next(search_columns).alias("first")
    ).select("*", "first.*")
    for search_column in search_columns:
        matched = documents.select(
            digest, explode(array(search_column)).alias("more")
        ).filter(size("more.matches") > 0)
        block_matches = materialise(
            matched.dropDuplicates(["digest"]), "benchmark-matches"
        )
        joined = lookup(
            results.withColumn("spread", spark_partition_id()),
            block_matches,
            ["digest"],
            "spread",
            how="left",
        )
        merged_columns = {
            name: array_union(name, coalesce(f"more.{name}", array()))
            for name in ("item_ids", "matches")
        }
        results = joined.withColumns(merged_columns).drop("more")
    return results.select(
        "carried",
        "n_words",
        *(sort_array(name).alias(name) for name in ("item_ids", "matches")),
    )


def _build_block_searches(
    benchmark: DataFrame,
    block_bytes: int,
    search_func: Callable[[_BenchmarkBlock, SuffixArray], pa.Array],
    result_type: str,
) -> Iterator[Column]:
    """Build one column per benchmark block that searches ``text``. A block exceeds ``block_bytes`` by at most one item."""
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), num_blocks)
        max_trimmed_bytes = (
            items.groupBy(block_id)
            .agg((F.sum(item_bytes) - F.max(item_bytes)).alias("bytes"))
            .agg(F.max("bytes"))
            .first()[0]
        )
        if (max_trimmed_bytes or 0) <= block_bytes:
            break
        num_blocks = -(-num_blocks * max_trimmed_bytes // block_bytes)

    def build_search_column(table: pa.Table) -> Column:
        broadcast_block = broadcast(benchmark.sparkSession, _BenchmarkBlock(table))

        def search_shard(texts: pa.Array) -> pa.Array:
            return search_func(
                broadcast_block.value,
                SuffixArray(texts, depth=broadcast_block.value.longest),
            )

        return make_text_udf(search_shard, result_type)("text")

    return (
        build_search_column(items.filter(block_id == index).toArrow())
        for index in range(num_blocks)
    )


def _find_window_matches_in_shard(
    items: _BenchmarkBlock, shard: SuffixArray, window: int
) -> pa.Array:
    match_lengths, source_suffixes = np.zeros((2, len(shard.order)), np.int64)
    ids = items.ids.to_pylist()
    ids_by_text = defaultdict(set)
    for length, suffixes, low, high in items.search(shard):
        if length < window:
            is_whole_item = np.diff(items.bounds)[items.item_at[suffixes]] == length
            suffixes = suffixes[is_whole_item]
            low = low[is_whole_item]
            high = high[is_whole_item]
        # Equal n-grams share a suffix array range and distinct ones have disjoint ranges, so each position appears once.
        low, first_indices, ngram_indices = np.unique(
            low, return_index=True, return_inverse=True
        )
        range_sizes = high[first_indices] - low
        positions = shard.order[concat_ranges(low, range_sizes)]
        match_lengths[positions], source_suffixes[positions] = length, np.repeat(
            suffixes[first_indices], range_sizes
        )
        if length <= window:
            ids_by_ngram = defaultdict(set)
            for ngram_index, item_index in zip(
                ngram_indices.tolist(), items.item_at[suffixes].tolist(), strict=True
            ):
                ids_by_ngram[ngram_index].add(ids[item_index])
            for ngram_index, text_index in set(
                zip(
                    sizes_to_parent_indices(range_sizes).tolist(),
                    shard.text_at[positions].tolist(),
                    strict=True,
                )
            ):
                ids_by_text[text_index] |= ids_by_ngram[ngram_index]

    positions = np.flatnonzero(match_lengths)
    positions = positions[
        np.diff(np.maximum.accumulate(positions + match_lengths[positions]), prepend=0)
        > 0
    ]
    non_null_id_sets = [
        ids_by_text.get(text_index, set()) - {None}
        for text_index in range(len(shard.text_starts))
    ]
    item_ids = pa.array(
        [item_id for id_set in non_null_id_sets for item_id in id_set], items.ids.type
    )
    return to_struct_array(
        n_words=shard.word_counts,
        item_ids=to_list_array(
            item_ids, sizes_to_offsets(np.fromiter(map(len, non_null_id_sets), int))
        ),
        matches=items.matches(
            shard, positions, match_lengths[positions], source_suffixes[positions]
        ),
    )


def _find_longest_matches_in_shard(
    items: _BenchmarkBlock, shard: SuffixArray
) -> pa.Array:
    """Return each item's longest match in the shard, grouped by the text that contains it."""
    match_lengths, source_suffixes, positions = np.zeros((3, len(items.ids)), np.int64)
    for length, suffixes, low, _ in items.search(shard):
        matched_items, first_indices = np.unique(
            items.item_at[suffixes], return_index=True
        )
        (
            match_lengths[matched_items],
            source_suffixes[matched_items],
            positions[matched_items],
        ) = (length, suffixes[first_indices], shard.order[low[first_indices]])
    matched_items = np.flatnonzero(match_lengths)
    matched_items = matched_items[np.argsort(positions[matched_items])]
    return items.matches(
        shard,
        positions[matched_items],
        match_lengths[matched_items],
        source_suffixes[matched_items],
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        return struct(
            end.alias("end"),
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        matches,
        struct(zero.alias("end"), zero.alias("words")),
        accumulate_coverage,
        lambda acc: acc.words,
    )
