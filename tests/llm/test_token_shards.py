"""Test best-fit bin packing against a linear search, and the written shards against the tokenizer output."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ridgecast.llm.queries import token_shard_index
from ridgecast.llm.token_shards import (
    ShardLayout,
    best_fit_decreasing,
    write_token_shards,
)
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    row_indices, _ = best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(row_indices, lengths).tolist()) == sorted(loads)


def test_shards_contain_each_token_once_with_position_id(
    spark, tmp_path, encoder, plain_ids
):
    rows = [(n, generate_prose(n, n)) for n in range(60)] + [
        (70, "a " * 63),
        (71, "a " * 64),
        *make_edge_case_rows(),
    ]
    layout = ShardLayout(end_id=1, pad_id=7, sequence_length=64)
    index = write_token_shards(
        create_documents_df(spark, rows), str(tmp_path), encoder, layout
    ).collect()
    shards = {
        path.name: dict(np.load(path)) for path in (tmp_path / "shards").iterdir()
    }
    assert {chunk.shard for chunk in index} == set(shards)

    actual, end_offsets = [], {}
    for chunk in index:
        shard = shards[chunk.shard]
        span = (chunk.row, slice(chunk.offset, chunk.offset + chunk.length))
        assert shard["position_ids"][span].tolist() == list(range(chunk.length))
        assert crc32(shard["input_ids"][span].astype("<u4")) == chunk.ids_crc32
        actual.append(
            (
                chunk.doc_id,
                chunk.doc_tokens,
                chunk.start,
                shard["input_ids"][span].tolist(),
            )
        )
        end_offsets.setdefault((chunk.shard, chunk.row), [0]).append(
            chunk.offset + chunk.length
        )
    tokenized_docs = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (n, len(ids), start, ids[start : start + 64])
        for n, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    for name, shard in shards.items():
        for row, cu_seqlens in enumerate(
            np.split(shard["cu_seqlens"], shard["row_splits"][1:-1])
        ):
            assert cu_seqlens.tolist() == sorted(end_offsets[name, row])
            assert set(shard["input_ids"][row, cu_seqlens[-1] :]) <= {7}


def test_shard_writes_are_deterministic(spark, tmp_path, encoder):
    docs_df = create_documents_df(spark, [(1, generate_prose(1, 50))])
    first_index_df, second_index_df = (
        write_token_shards(docs_df, f"{tmp_path}/{run}", encoder, ShardLayout(1))
        for run in "ab"
    )
    assert first_index_df.collect() == second_index_df.collect()


def test_empty_input_writes_no_shards(spark, tmp_path, encoder):
    assert (
        write_token_shards(
            create_documents_df(spark, []), str(tmp_path), encoder, ShardLayout(1)
        ).collect()
        == []
    )
    assert list((tmp_path / "shards").iterdir()) == []


def test_padding_is_under_one_percent_on_recorded_corpus(spark, recorded):
    num_tokens, num_rows = (
        token_shard_index(spark, recorded)
        .selectExpr("sum(length)", "count(DISTINCT shard, row)")
        .first()
    )
    assert num_tokens / (num_rows * 2048) > 0.99
