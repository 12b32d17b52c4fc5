"""Test suffix-array matching against a brute-force sliding-window reference."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridgecast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from ridgecast.llm.queries import benchmark_overlap, read_table
from ridgecast.llm.suffix_array import sort_suffixes
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        ngrams = (
            (start, words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        matches = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield doc_id, len(words), len(matched_positions), sorted(
            {item for _, ngram in matches for item in item_ids_by_ngram[ngram]} - {None}
        )


def generate_small_vocab_texts(seed, count, max_words):
    """Generate texts from a four-word vocabulary, so that random matches of every length are common."""
    rng = Random(seed)
    return [
        (n, " ".join(rng.choices(["a", "B,", "é", "7"], k=rng.randint(2, max_words))))
        for n in range(count)
    ]


@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols), len(symbols)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force(spark, block_bytes):
    rows = [*generate_small_vocab_texts(1, 80, 30), *make_edge_case_rows()]
    items = [
        *generate_small_vocab_texts(2, 12, 9),
        (20, None),
        (21, "?!"),
        (22, "WORD"),
        (22, "WORD"),
        (None, generate_prose(910, 40)),
    ]
    actual = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, items),
        5,
        block_bytes,
    ).collect()
    assert to_sorted_tuples(row[:4] for row in actual) == to_sorted_tuples(
        reference_overlap(rows, items, 5)
    )

    doc_texts = dict(rows[:80])
    item_texts = dict(items)
    for doc_id, match in (
        (row.doc_id, match)
        for row in actual
        if row.doc_id in doc_texts
        for match in row.matches
    ):
        matched_words = tokenize_words(doc_texts[doc_id])[match.start :][: match.length]
        assert len(matched_words) == match.length
        assert (
            matched_words
            == tokenize_words(item_texts[match.item_id])[match.item_start :][
                : match.length
            ]
        )


def test_finds_longest_match_per_item_across_shards(spark):
    rows = generate_small_vocab_texts(3, 30, 40)
    items = [*generate_small_vocab_texts(4, 10, 25), (10, "absent")]
    words_by_doc, words_by_item = (
        {key: tokenize_words(text) for key, text in records}
        for records in (rows, items)
    )
    doc_ngrams = {
        words[start:stop]
        for words in words_by_doc.values()
        for stop in range(len(words) + 1)
        for start in range(stop)
    }
    actual = find_longest_matches(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    assert sorted(row.item_id for row in actual) == list(range(10))
    for row in actual:
        item_words = words_by_item[row.item_id]
        assert row.length == max(
            b - a
            for b in range(len(item_words) + 1)
            for a in range(b)
            if item_words[a:b] in doc_ngrams
        )
        assert (
            item_words[row.item_start :][: row.length]
            == words_by_doc[row.doc_id][row.start :][: row.length]
        )


def test_drops_ten_word_match_but_keeps_shorter_or_split_matches(spark):
    words = [f"w{n}" for n in range(12)]
    rows = list(
        enumerate(map(" ".join, [words[1:11], words[:9], words[:6], words[6:]]))
    )
    decontaminated_df = drop_contaminated(
        create_documents_df(spark, rows).coalesce(1),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "-".join(words))]),
    )
    assert decontaminated_df.collect() == create_documents_df(spark, rows[1:]).collect()


def test_handles_empty_inputs(spark):
    empty_benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert find_contamination(
        create_documents_df(spark, [(1, "a b")]), empty_benchmark_df
    ).collect() == [(1, 2, 0, [], [])]


def test_recorded_corpus_matches_brute_force(spark, recorded):
    rows = read_table(spark, recorded).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in reference_overlap(
            rows, read_table(spark, recorded, "benchmark").collect(), 10
        )
    ]
    actual = benchmark_overlap(spark, recorded).collect()
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(expected)
    assert {
        row.contaminated for row in actual if 10 <= row.longest_match <= row.n_hit
    } == {True}
