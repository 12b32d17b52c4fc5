"""Test that each pipeline stage removes exactly the documents it targets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ridgecast.llm.queries import read_table
from ridgecast.sources.workspace import materialise
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose
from tests.support import create_df, collect_sorted, fail_before_publish

QUESTION = generate_prose(777, 25)


def write_tables(spark, data_dir, rows, labels):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, plain_ids):
    clean_rows = [(n, generate_prose(n, 400 + 40 * n)) for n in range(40)]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (n, generate_prose(n, 400).replace(" ", "### ")) for n in range(40, 60)
    ]
    injected_rows = [
        (60, clean_rows[1][1]),
        (61, clean_rows[39][1] + " more"),
        (62, f"{generate_prose(62, 400)} {QUESTION}"),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows,
        [(n, int(n < 40)) for n in range(0, 60, 2)],
    )

    docs_df, remaining_ids, removed_by_stage = (
        read_table(spark, data_dir),
        set(range(63)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialise(
            stage(spark, docs_df, data_dir), name
        )
        assert docs_df.dtypes == input_dtypes
        removed_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.select("doc_id").collect()}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(40, 60)), {60}, {61}, {62}]
    token_counts_df = (
        corpus_pipeline.pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(plain_ids(text)) + 1 for n, text in clean_rows
    }


def test_handles_edge_case_rows_without_labels(spark, tmp_path):
    chunks = (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_edge_case_rows(), [])
        )
        .filter("start = 0")
        .collect()
    )
    assert sorted((chunk.doc_id for chunk in chunks), key=str) == [
        902,
        903,
        904,
        905,
        906,
        907,
        907,
        None,
    ]


def test_invalid_utf8_is_decoded_as_replacement_character(spark, tmp_path, plain_ids):
    # The text is deliberately invalid UTF-8.
    malformed_df = create_documents_df(spark, [(1, None)]).withColumn(
        "text", lit(b"caf\xe9 au lait").cast("string")
    )
    data_dir = write_tables(spark, tmp_path, [], [])
    decontaminated_df = corpus_pipeline.keep_uncontaminated(
        spark, malformed_df, data_dir
    )
    (chunk,) = corpus_pipeline.pack(spark, decontaminated_df, data_dir).collect()
    assert chunk.doc_tokens == len(plain_ids("caf\ufffd au lait")) + 1


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_interrupted_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(1), make_drop_stage(2), make_drop_stage(3)],
    )
    data_dir = write_tables(spark, tmp_path, [(n, "text") for n in range(5)], [])
    with fail_before_publish("without_2"), pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{tmp_path}/stages")
    for _ in range(2):
        assert collect_sorted(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{tmp_path}/stages"),
            "doc_id",
        ) == [(0,), (4,)]
    assert calls == [1, 2, 2, 3]
