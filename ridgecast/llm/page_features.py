"""Two disjoint feature sets for a document: text content, and page metadata and layout."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from ridgecast.llm.batches import flatten_to_bytes, sizes_to_parent_indices
from ridgecast.llm.words import Words

# Byte classes: uppercase letters, lowercase letters, digits, non-ASCII bytes, and one class per punctuation mark.
_BYTE_CLASSES = (
    ascii_uppercase.encode(),
    ascii_lowercase.encode(),
    digits.encode(),
    bytes(range(0x80, 0x100)),
    *(mark.encode() for mark in punctuation),
)
_NUM_WORD_STATS = 7
_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
_SIZE_BINS, _LINE_BINS = 20, 12

NUM_TEXT_FEATURES = len(_BYTE_CLASSES) + _NUM_WORD_STATS + _WORD_BUCKETS
NUM_PAGE_FEATURES = (
    _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + _SIZE_BINS + 2 * _LINE_BINS + 2
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract byte-class fractions, word length and repetition statistics, and hashed word counts from each full text.

    Fractions are square-root transformed to put rare and common features on a comparable scale between 0 and 1.
    """
    words = Words.of(texts)
    codes, unique_words = words.coded()
    text_indices = sizes_to_parent_indices(words.counts)
    num_words = np.maximum(words.counts, 1)
    flat_indices = (
        text_indices * _WORD_BUCKETS
        + _hash_to_buckets(unique_words, _WORD_BUCKETS)[codes]
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)

    same_text = text_indices[1:] == text_indices[:-1]
    bigrams = (codes[:-1].astype(np.int64) * len(unique_words) + codes[1:])[same_text]
    repeated_words, max_repeats = _count_repeats(text_indices, codes, len(texts))
    repeated_bigrams, _ = _count_repeats(
        text_indices[1:][same_text], bigrams, len(texts)
    )
    consecutive_repeats = np.bincount(
        text_indices[1:][same_text & (codes[1:] == codes[:-1])], minlength=len(texts)
    )
    word_lengths = np.diff(words.offsets) - 1
    num_short, num_long = (
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (word_lengths <= 3, word_lengths > 24)
    )
    counts = np.column_stack(
        [
            repeated_words,
            max_repeats,
            repeated_bigrams,
            consecutive_repeats,
            num_short,
            num_long,
            bucket_counts,
        ]
    )
    return np.column_stack(
        [
            np.sqrt(_byte_class_fractions(texts)),
            np.log(num_words) / 10,
            np.sqrt(counts / num_words[:, None]),
        ]
    )


def extract_page_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, sizes: pa.Array
) -> np.ndarray:
    """Encode each page's source, declared language, declared size and line statistics as features."""
    lines_by_text = pc.split_pattern(pc.ascii_rtrim_whitespace(texts), "\n")
    lines = lines_by_text.flatten()
    line_counts = lines_by_text.value_lengths().to_numpy()
    text_indices = sizes_to_parent_indices(line_counts)
    ends_with_period = np.asarray(pc.ends_with(pc.ascii_rtrim_whitespace(lines), "."))
    mean_line_length = pc.binary_length(texts).to_numpy() / line_counts
    return np.column_stack(
        [
            np.eye(_SOURCE_BUCKETS)[
                _hash_to_buckets(sources.fill_null(""), _SOURCE_BUCKETS)
            ],
            np.eye(_LANGUAGE_BUCKETS)[
                _hash_to_buckets(languages.fill_null(""), _LANGUAGE_BUCKETS)
            ],
            _one_hot_log2_bins(sizes.fill_null(0).to_numpy(), _SIZE_BINS),
            _one_hot_log2_bins(line_counts, _LINE_BINS),
            _one_hot_log2_bins(mean_line_length, _LINE_BINS),
            np.bincount(text_indices, ends_with_period, len(texts)) / line_counts,
            ends_with_period[np.cumsum(line_counts) - 1],
        ]
    )


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])],
        float,
    )
    class_masks = np.array(
        [np.bincount(list(byte_class), minlength=256) for byte_class in _BYTE_CLASSES],
        float,
    )
    return byte_counts @ class_masks.T / np.maximum(np.diff(offsets), 1)[:, None]


def _count_repeats(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeats (occurrences after the first), in total and for its most frequent value."""
    stride = int(values.max(initial=0)) + 1
    keys, counts = np.unique(text_indices * stride + values, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, keys // stride, counts - 1)
    return np.bincount(keys // stride, counts - 1, num_texts), max_repeats


def _hash_to_buckets(strings: pa.Array, num_buckets: int) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh32_intdigest, values), np.int64, len(values)) % num_buckets
    )


def _one_hot_log2_bins(values: np.ndarray, num_bins: int) -> np.ndarray:
    return np.eye(num_bins)[
        np.minimum(np.log2(np.maximum(values, 1)).astype(int), num_bins - 1)
    ]
