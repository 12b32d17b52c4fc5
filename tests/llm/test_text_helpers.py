"""Test batched splitting, slicing and tokenization against per-text reference implementations."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ridgecast.llm.batches import balanced_slices
from ridgecast.llm.encoding import TextEncoder, resolve_tokenizer_path
from ridgecast.llm.words import ALPHANUMERIC, WHITESPACE_DELIMITED, WordCache, Words

CHARACTERS = [
    *"aZs19'.,!<=|_ \n\r\t\x0b\x1c\x00éΣİ日🙂\xa0\x85\u2003\u3000\u0301\u0338"
]
CHARACTERS += ["'re", "the", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(CHARACTERS), max_size=30).map("".join), max_size=6
)


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    for rule, pattern in (
        (WHITESPACE_DELIMITED, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = Words.of(pa.array(["skipped", *texts])[1:], rule)
        codes, vocabulary = words.coded()
        actual = [
            vocabulary.take(codes[start:stop]).to_pylist()
            for start, stop in pairwise(words.bounds)
        ]
        assert actual == [
            re.findall(pattern, text.encode().lower().decode()) for text in texts
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segmented_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(TEXTS)
    @settings(max_examples=500, deadline=None)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
        actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]

    assert_matches_tokenizer()


def test_respects_pre_tokenizer_that_splits_within_words(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split("q", "isolated"), tokenizer.pre_tokenizer]
    )
    tokenizer.save(str(tmp_path / "split.json"))
    ids, _ = TextEncoder(str(tmp_path / "split.json")).encode(pa.array(["equal quest"]))
    assert ids.tolist() == tokenizer.encode("equal quest", add_special_tokens=False).ids


def test_rejects_tokenizer_incompatible_with_segmented_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="reach across"):
        TextEncoder(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize(
    ("max_bytes", "computed"), [(1 << 20, "a bb ccc"), (1, "a bb ccc a")]
)
def test_word_cache_recomputes_only_after_exceeding_max_bytes(max_bytes, computed):
    cache, cache_misses = WordCache(max_bytes), []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    for words in (["a", "bb"], ["ccc", "bb"], ["a"]):
        assert cache.get(pa.array(words), compute_lengths).to_pylist() == [
            len(word) for word in words
        ]
    assert cache_misses == computed.split()


@given(st.lists(st.integers(0, 50), max_size=40), st.integers(1, 100))
def test_balanced_slices_cover_input_with_bounded_size(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in balanced_slices(np.array(sizes, int), limit)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch[:-1]) <= limit for batch in batches)
