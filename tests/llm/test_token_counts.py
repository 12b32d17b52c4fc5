"""Test incrementally updated token counts against fully re-encoding the edited text."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from ridgecast.llm.encoding import TextEncoder, resolve_tokenizer_path
from ridgecast.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from ridgecast.sources.workspace import materialise
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)

INSERTS = [
    "",
    "",
    " ",
    "  \n",
    "x",
    "'s",
    "é",
    "\u0301",
    "\xa0",
    "12",
    ".",
    "🙂",
    "<|endoftext|>",
    generate_prose(0, 40),
]


def apply_text_edits(text, edits):
    for start, end, replacement in edits:
        start = min(max(start, 0), len(text))
        text = text[:start] + replacement + text[max(end, start) :]
    return text


def with_edits(counts_df, edits):
    edits_df = counts_df.sparkSession.createDataFrame(
        list(edits.items()), f"doc_id bigint, edits {EDITS_TYPE}"
    )
    return counts_df.join(edits_df, "doc_id", "left")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_stay_exact_after_repeated_random_edits(spark, name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng, texts = Random(7), {n: generate_prose(n, n // 3) for n in range(150)}
    counts_df = count_tokens(
        create_documents_df(spark, texts.items()), encoder, leaf_units=2
    )
    for _ in range(3):
        edits = {
            n: [
                (
                    start,
                    start + rng.choice([-1, 0, 0, 1, 2, 9, 60, 999]),
                    rng.choice(INSERTS),
                )
                for start in rng.choices(range(-2, len(text) + 3), k=rng.randint(0, 6))
            ]
            for n, text in texts.items()
        }
        texts = {n: apply_text_edits(text, edits[n]) for n, text in texts.items()}
        counts_df = materialise(
            apply_edits(with_edits(counts_df, edits), col("edits"), encoder, 2), "trees"
        )
        for row in counts_df.collect():
            assert row.text == texts[row.doc_id]
            assert row.n_tokens == len(
                tokenizer.encode(row.text, add_special_tokens=False)
            )
            assert row.tree.chars[1] == len(row.text)
            for sums in row.tree:
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in range(1, len(sums) // 2)
                )


def test_handles_edge_case_rows_and_reencodes_only_near_edits(
    spark, encoder, plain_ids
):
    edits = {
        905: [(70_000, 70_003, "new")],
        900: [(0, 0, "first")],
        903: [None, (None, 1, "x"), (0, 2, None)],
    }
    effective_edits = edits | {903: [(0, 2, "")]}
    counts_df = with_edits(
        count_tokens(create_documents_df(spark, make_edge_case_rows()), encoder), edits
    )
    actual = apply_edits(counts_df, col("edits"), encoder).collect()

    edited_rows = [
        (n, text, apply_text_edits(text or "", effective_edits.get(n, [])))
        for n, text in make_edge_case_rows()
    ]
    expected = [
        (n, len(plain_ids(old_text)), len(plain_ids(new_text)))
        for n, old_text, new_text in edited_rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.previous_tokens, row.n_tokens) for row in actual
    ) == to_sorted_tuples(expected)
    assert {row.doc_id for row in actual if row.encoded_chars} == set(edits)
    assert max(row.encoded_chars for row in actual) < 500


def test_empty_input_returns_no_counts(spark, encoder):
    assert (
        apply_edits(
            count_tokens(create_documents_df(spark, []), encoder), lit(None), encoder
        ).collect()
        == []
    )
