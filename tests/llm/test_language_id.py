"""Test the forward algorithm against exhaustive segmentation, and language identification on held-out texts."""

from __future__ import annotations

from collections import Counter
from math import log, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ridgecast.llm.language_id import train_language_identifier
from ridgecast.llm.lattice import Lattice, PieceVocabulary
from ridgecast.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)

SMALL_VOCABULARY = PieceVocabulary(
    piece.encode() for piece in (" a", "ab", "ba", " aba", "bab", "é", "aé")
)
WORDS = ["a", "abab", "baébab", "abxab", "z"]


def enumerate_segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


@pytest.mark.parametrize("stepped_bytes", [512, 2])
def test_lattice_sums_over_all_segmentations(monkeypatch, stepped_bytes):
    monkeypatch.setattr("ridgecast.llm.lattice._STEPPED_BYTES", stepped_bytes)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(SMALL_VOCABULARY)))
    word_counts = np.arange(1, len(WORDS) + 1)
    log_likelihoods = []
    piece_counts = Counter()
    for word, count in zip(WORDS, word_counts, strict=True):
        segmentations = [
            (piece_ids, prod(probabilities[piece_ids]))
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        ]
        total = sum(probability for _, probability in segmentations)
        log_likelihoods.append(log(total))
        for piece_ids, probability in segmentations:
            for piece_id in piece_ids:
                piece_counts[piece_id] += count * probability / total

    lattice = Lattice(SMALL_VOCABULARY, pa.array(WORDS))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        log_likelihoods
    )
    expected_counts = [
        piece_counts[piece_id] for piece_id in range(len(SMALL_VOCABULARY))
    ]
    assert lattice.expected_counts(np.log(probabilities), word_counts) == pytest.approx(
        expected_counts
    )


def test_ignores_held_out_labels_and_handles_edge_case_rows(spark, tmp_path):
    true_langs = dict(enumerate(list(SYLLABLES) * 20))
    held_out_ids = {
        doc_id for doc_id in true_langs if crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (n, generate_prose(n, 30, lang).upper(), "wrong")
        for n, lang in true_langs.items()
        if n in held_out_ids
    ]
    rows += [
        (n, generate_prose(n, 60, lang), lang)
        for n, lang in true_langs.items()
        if n not in held_out_ids
    ]
    rows += [(800, "12 + 3 = ²…", "aa"), *make_edge_case_rows()]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert len(predictions) == len(rows)
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in true_langs
    } == true_langs
    assert {
        row.doc_id for row in predictions if row.held_out and row.doc_id in true_langs
    } == held_out_ids
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {800, 900, 901, 902, None}
    assert all(1 / 3 <= row.score <= 1 for row in predictions if row.lang_pred != "und")


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = create_documents_df(spark, [(1, "abab", "yy"), (2, "abab", "xx")])
    assert {
        row[1:]
        for row in train_language_identifier(same_text_df, SMALL_VOCABULARY)
        .identify(same_text_df)
        .collect()
    } == {("xx", 0.5)}


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_identifier(create_documents_df(spark, []), SMALL_VOCABULARY)
    assert model.identify(create_documents_df(spark, [])).collect() == []
    assert model.identify(create_documents_df(spark, [(1, "abab")])).collect() == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy_on_recorded_corpus(spark, recorded):
    eval_df = (
        predicted_languages(spark, recorded)
        .filter("held_out")
        .join(read_table(spark, recorded), "doc_id")
    )
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
