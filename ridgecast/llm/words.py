"""Word tokenization and caching of per-word results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgecast.llm.batches import (
    dictionary_encode,
    flatten_to_bytes,
    index_in,
    to_string_array,
    translate,
)

_SPACE_BYTE = ord(" ")


def _build_translation_table(is_delimiter: Callable[[bytes], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII delimiters to spaces."""
    characters = [bytes([code]) for code in range(256)]
    return b"".join(
        b" " if char.isascii() and is_delimiter(char) else char.lower()
        for char in characters
    )


WHITESPACE_DELIMITED = _build_translation_table(bytes.isspace)
ALPHANUMERIC = _build_translation_table(lambda char: not char.isalnum())
ALPHABETIC = _build_translation_table(lambda char: not char.isalpha())


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    ``data`` holds the UTF-8 encoded words, each followed by one space. Word ``i`` starts at ``offsets[i]``, and
    text ``t`` spans the word indices from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_DELIMITED
    ) -> Words:
        data, text_offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = translate(data, translation_table)
        keep_mask = data != _SPACE_BYTE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = data[keep_mask]
        return cls(
            data,
            np.append(0, np.flatnonzero(data == _SPACE_BYTE) + 1),
            np.searchsorted(word_ends, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        codes, vocabulary = dictionary_encode(to_string_array(self.data, self.offsets))
        return codes, pc.ascii_rtrim(vocabulary, " ")


class WordCache:
    """Cache for an expensive per-word function. Exceeding ``max_bytes`` evicts all but the current batch."""

    def __init__(self, max_bytes: int = 48 << 20) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the results for ``words``, which must be distinct, passing only cache misses to ``compute``."""
        request_indices = index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        cached_results = pa.concat_arrays([*self._results, compute(misses)])
        cached_words = pa.concat_arrays([self._words, misses])
        results = cached_results.take(cache_indices)
        if cached_words.nbytes + cached_results.nbytes > self._max_bytes:
            cached_words, cached_results = words, results
        self._words, self._results = cached_words, [cached_results]
        return results
