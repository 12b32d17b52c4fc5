"""A word-level suffix array for one shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridgecast.llm.batches import sizes_to_parent_indices
from ridgecast.llm.words import ALPHANUMERIC, Words


class SuffixMatches(NamedTuple):
    """The ``queries`` whose first ``length`` words match, each with its suffix array range ``[low, high)``."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Word-level suffixes of the texts, sorted by their first ``depth`` words.

    Each text ends with a unique sentinel, so matches cannot span texts. ``order`` holds the sorted suffixes' start
    positions, ``text_at`` maps each position to its text, and ``text_starts`` holds each text's start position.
    """

    def __init__(self, texts: pa.Array, depth: int) -> None:
        words = Words.of(texts, ALPHANUMERIC)
        codes, self.vocabulary = words.coded()
        text_indices = np.arange(len(texts))
        self.word_counts = words.counts
        self.text_at = sizes_to_parent_indices(words.counts + 1)
        self.text_starts = words.bounds[:-1] + text_indices
        self._symbols = np.insert(
            codes, words.bounds[1:], len(self.vocabulary) + text_indices
        )
        self.order = sort_suffixes(self._symbols, depth)

    def search(self, symbols: np.ndarray, ends: np.ndarray) -> Iterator[SuffixMatches]:
        """Binary-search every suffix ``symbols[i:ends[i]]``, extending one word at a time until no matches remain."""
        queries = np.arange(len(symbols))
        low, high = np.zeros_like(queries), np.full_like(queries, len(self.order))
        for offset in count():
            targets = np.where(
                queries + offset < ends[queries],
                symbols.take(queries + offset, mode="clip"),
                -1,
            )
            queries, targets, low, high = (
                array[targets >= 0] for array in (queries, targets, low, high)
            )
            low = self._first_at_least(targets, offset, low, high)
            high = self._first_at_least(targets + 1, offset, low, high)
            queries, low, high = (array[low < high] for array in (queries, low, high))
            if not len(queries):
                return
            yield SuffixMatches(offset + 1, queries, low, high)

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (is_active := low < high).any():
            middle = (low + high) // 2
            is_below = (
                self._symbols.take(
                    self.order.take(middle, mode="clip") + offset, mode="clip"
                )
                < targets
            )
            low = np.where(is_active & is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling. As in Larsson and Sadakane (2007), each round sorts only those still tied.

    Every symbol must be less than ``len(symbols)``, and the last symbol must be unique.
    """
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    slots = order.copy()
    suffixes = order.copy()
    prefix_length = 1
    while len(slots) and prefix_length < max(depth, 2):
        keys = ranks[suffixes] * len(symbols) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        order[slots] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        prefix_length = 2 * prefix_length
    return order
