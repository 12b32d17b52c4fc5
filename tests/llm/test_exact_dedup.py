"""Test that block-based exact deduplication produces the same groups as full-text comparison."""

from __future__ import annotations

from itertools import product

import duckdb

from ridgecast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ridgecast.llm.queries import exact_copy_groups, read_table
from ridgecast.llm.sql import EXACT_COPY_GROUPS
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows


def reference_duplicate_groups(docs_df):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs_df.toArrow())
            .sql(EXACT_COPY_GROUPS)
            .to_arrow_table()
        )


def test_distinguishes_all_sequences_of_skewed_blocks(spark, no_broadcasts):
    texts = [
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    ]
    rows = [
        *enumerate(texts + [" ".join(text) for text in texts[::3]]),
        *[(5_000, "abbab")] * 600,
    ]
    docs_df = create_documents_df(spark, rows)
    assert_same_rows(
        find_exact_duplicates(docs_df, block_bytes=2).drop("identity").toArrow(),
        reference_duplicate_groups(docs_df),
    )


def test_handles_edge_case_rows_and_long_shared_prefixes(spark):
    prefix = generate_prose(1, 1_000)
    docs_df = create_documents_df(
        spark,
        [
            (1, prefix + "x"),
            (2, prefix + "y"),
            (3, prefix + "\nx"),
            (4, "a\xa0"),
            (5, "a"),
            *make_edge_case_rows(),
        ],
    )
    assert_same_rows(
        find_exact_duplicates(docs_df).drop("identity").toArrow(),
        reference_duplicate_groups(docs_df),
    )


def test_keeps_longest_row_unchanged_and_breaks_ties_by_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab\n"),
        (None, "ab "),
        (4, "é"),
        (4, "é"),
        (4, "z"),
        (None, "q"),
        (5, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, "ab\n"), (4, "é"), (4, "z"), (None, "q"), (5, None)]
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        create_documents_df(spark, expected).collect()
    )


def test_deduplication_shuffles_each_join_side_once(spark, no_broadcasts, capsys):
    drop_exact_duplicates(create_documents_df(spark, [(1, "a"), (2, "a")])).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_recorded_corpus_matches_reference_sql(spark, recorded):
    assert_same_rows(
        exact_copy_groups(spark, recorded).toArrow(),
        reference_duplicate_groups(read_table(spark, recorded)),
    )
