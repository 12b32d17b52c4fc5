"""Test packed sequences against the concatenated tokenizer output."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from ridgecast.llm.packing import assemble_sequences, concatenate_and_chunk
from ridgecast.llm.queries import packed_pieces, read_table
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose


def test_sequences_match_concatenated_documents(spark, encoder, plain_ids):
    rows = [
        (0, "a " * 31),
        *((n, generate_prose(n, 3 * n)) for n in range(1, 30)),
        *make_edge_case_rows(),
    ]
    token_stream = [
        (doc_id, doc_offset, token)
        for doc_id, text in rows
        for doc_offset, token in enumerate([*plain_ids(text), 1])
    ]
    chunks_df = concatenate_and_chunk(
        create_documents_df(spark, rows), encoder, end_id=1, sequence_length=32
    )
    sequences = sorted(assemble_sequences(chunks_df, 32, pad_id=7).collect())

    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(token_stream) // 32))
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert ids == [token for *_, token in token_stream] + [7] * (
        -len(token_stream) % 32
    )
    positions = [
        (row.sequence_id * 32 + chunk.offset + i, chunk.doc_id, chunk.start + i)
        for row in sequences
        for chunk in row.boundaries
        for i in range(chunk.length)
    ]
    assert positions == [
        (position, doc_id, doc_offset)
        for position, (doc_id, doc_offset, _) in enumerate(token_stream)
    ]


def test_empty_input_returns_no_chunks(spark, encoder):
    assert (
        concatenate_and_chunk(
            create_documents_df(spark, []), encoder, end_id=1
        ).collect()
        == []
    )


def test_chunk_checksums_match_recorded_corpus(spark, recorded, plain_ids):
    tokens_by_doc = {
        row.doc_id: np.array([*plain_ids(row.text), 1], "<u4")
        for row in read_table(spark, recorded).collect()
    }
    chunks = packed_pieces(spark, recorded).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            crc32(token_ids[chunk.start : chunk.start + chunk.length]),
            len(token_ids),
        )
