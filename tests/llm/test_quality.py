"""Test the co-trained quality classifier against held-out labels."""

from __future__ import annotations

import pytest

from ridgecast.llm.quality import (
    CoTrainingSettings,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from ridgecast.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document(doc_id, kind, source):
    """Build a document row containing clean prose or one of two kinds of synthetic low-quality text."""
    text = generate_prose(doc_id, 80)
    text = {
        "good": text,
        "symbols": text.replace(" ", "$$$ "),
        "shouting": text.upper().replace(" ", "!! "),
    }[kind]
    return doc_id, text, "aa", source, 500


def test_text_view_learns_new_low_quality_pattern_from_page_view_pseudo_labels(spark):
    labelled = [make_document(n, "good", "library") for n in range(100)] + [
        make_document(n, "symbols", "farm") for n in range(100, 200)
    ]
    unlabelled = [make_document(n, "good", "library") for n in range(200, 300)]
    unlabelled += [make_document(n, "shouting", "farm") for n in range(300, 400)]
    docs_df = create_documents_df(spark, labelled + unlabelled)
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(200)])
    eval_df = create_documents_df(
        spark,
        [
            make_document(500, "shouting", "elsewhere"),
            make_document(501, "good", "elsewhere"),
        ],
    )

    baseline_model, cotrained_model = (
        train_quality_model(docs_df, labels_df, CoTrainingSettings(rounds=rounds))
        for rounds in (0, 2)
    )
    baseline_score, cotrained_score = (
        eval_df.select(model.scores().text_score).first()[0]
        for model in (baseline_model, cotrained_model)
    )
    assert cotrained_score < 0.05 < baseline_score
    num_labels_to_text_view, num_labels_to_page_view = cotrained_model.exchanged[-1]
    assert num_labels_to_text_view == len(unlabelled)
    assert num_labels_to_page_view > cotrained_model.exchanged[0][1]
    assert (
        drop_low_quality(eval_df, cotrained_model).collect()
        == eval_df.filter("doc_id = 501").collect()
    )


def test_returns_valid_probabilities_for_edge_case_rows_and_labels(
    spark, no_broadcasts
):
    rows = [
        make_document(1, "good", "library"),
        (2, "$$$", None, None, -5),
        *make_edge_case_rows(),
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (907, 0), (907, 1), (900, None), (None, 0), (77, 1)],
    )
    scores = score_quality(
        create_documents_df(spark, rows), labels_df, CoTrainingSettings(rounds=1)
    ).collect()
    assert to_sorted_tuples(row[:1] for row in scores) == to_sorted_tuples(
        row[:1] for row in rows
    )
    assert all(0 <= value <= 1 for row in scores for value in row[1:])


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scores_df = score_quality(
        create_documents_df(spark, rows),
        create_df(spark, LABELS_SCHEMA, []),
        CoTrainingSettings(rounds=1),
    )
    assert scores_df.collect() == [(1, 0.5, 0.5, 0.5)] * len(rows)


def test_held_out_accuracy_and_calibration_on_recorded_corpus(
    spark, recorded, tmp_path
):
    labels_df = read_table(spark, recorded, "labels")
    read_table(spark, recorded).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    eval_df = quality_scores(spark, str(tmp_path)).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    accuracy, brier_score = eval_df.selectExpr(
        "avg(int(int(kept) = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy > 0.97
    assert brier_score < 0.02
