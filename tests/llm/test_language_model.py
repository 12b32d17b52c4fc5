"""Test the log-bilinear network against reference formulas, and its scores against exact counts and held-out texts."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import product
from math import isfinite, log10
from random import Random
from zlib import crc32

import numpy as np
import pytest

from ridgecast.llm.language_model import ModelSettings, train_language_model
from ridgecast.llm.log_bilinear import LogBilinear, Softmax
from ridgecast.llm.queries import language_model_scores
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)

RNG = np.random.default_rng(2)
INITIAL_NETWORK = LogBilinear.initial(RNG.dirichlet(np.ones(5)), dimensions=3)
NETWORK = replace(
    INITIAL_NETWORK, weights=RNG.normal(0, 0.5, INITIAL_NETWORK.weights.shape)
)


def reference_logits(network, prev2, prev1):
    input_embeddings, context_weights, output_embeddings, biases = network.parts()
    return (
        output_embeddings
        @ (
            np.concatenate([input_embeddings[prev2], input_embeddings[prev1]])
            @ context_weights
        )
        + biases
    )


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in reference_tokens(text)
    )
    for doc_id, tokens in ((doc_id, reference_tokens(text)) for doc_id, text in rows):
        base_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), round(
            base_score, 4
        )


def test_probabilities_match_full_softmax():
    contexts = list(product(range(5), repeat=2))
    weights = np.array(
        [
            NETWORK.unigram * np.exp(reference_logits(NETWORK, *context))
            for context in contexts
        ]
    )
    log_probs = Softmax(NETWORK).log_probabilities(
        np.array(list(product(range(5), repeat=3)))
    )
    assert np.exp(log_probs) == pytest.approx(
        (weights / weights.sum(axis=1, keepdims=True)).ravel(), rel=1e-5
    )


def test_contrastive_loss_gradient_matches_finite_differences():
    examples = RNG.integers(0, 5, (2, 4, 3))
    noise = RNG.integers(0, 5, (2, 3))

    def compute_loss(weights):
        total = 0
        for batch, noise_samples in zip(examples, noise, strict=True):
            for prev2, prev1, target in batch:
                log_odds = reference_logits(
                    replace(NETWORK, weights=weights), prev2, prev1
                ) - np.log(len(noise_samples))
                total += (
                    np.logaddexp(0, -log_odds[target])
                    + np.logaddexp(0, log_odds[noise_samples]).sum()
                )
        return total

    steps = np.eye(len(NETWORK.weights)) * 1e-5
    numerical_gradient = [
        (compute_loss(NETWORK.weights + step) - compute_loss(NETWORK.weights - step))
        / 2e-5
        for step in steps
    ]
    assert NETWORK.gradient(examples, noise) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_counts_are_exact_and_scores_are_independent_of_broadcast_size(
    spark, no_broadcasts
):
    train_rows = [
        (n, generate_prose(n, 200)) for n in range(10)
    ] + make_edge_case_rows()[:5]
    rows = [*train_rows[:3], *make_edge_case_rows()]
    join_scores, broadcast_scores = (
        train_language_model(
            create_documents_df(spark, train_rows),
            ModelSettings(symbols=64, rounds=1, common_words=num_common_words),
        )
        .score(create_documents_df(spark, rows))
        .collect()
        for num_common_words in (20, 10_000)
    )
    expected = to_sorted_tuples(reference_scores(rows, train_rows))
    for actual in (join_scores, broadcast_scores):
        assert (
            to_sorted_tuples((*row[:3], round(row.base_score, 4)) for row in actual)
            == expected
        )
        assert all(isfinite(row.score) and row.score < 0 for row in actual)
    assert sorted(row.score for row in join_scores) == pytest.approx(
        sorted(row.score for row in broadcast_scores)
    )


def test_learns_word_order(spark):
    rng = Random(1)
    cycle = [f"w{n}" for n in range(12)] * 10
    train_rows = [(n, " ".join(cycle[rng.randrange(12) :][:80])) for n in range(300)]
    model = train_language_model(create_documents_df(spark, train_rows))
    eval_df = create_documents_df(
        spark, [(1, " ".join(cycle[:36])), (2, " ".join(rng.sample(cycle[:36], 36)))]
    )
    ordered, shuffled = sorted(model.score(eval_df).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


def test_excludes_held_out_documents_from_training_counts(spark, tmp_path):
    rows = [(n, f"only{n} shared") for n in range(30)]
    held_out_ids = {n for n, _ in rows if crc32(str(n).encode()) % 7 == 2}
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (n, n in held_out_ids, 3, 3 - (n in held_out_ids), 3 * (30 - len(held_out_ids)))
        for n, _ in rows
    ]
    assert (
        sorted(row[:5] for row in language_model_scores(spark, str(tmp_path)).collect())
        == expected
    )


def test_scores_documents_without_training_data(spark):
    model = train_language_model(
        create_documents_df(spark, []), ModelSettings(rounds=1)
    )
    assert model.score(create_documents_df(spark, [])).collect() == []
    (row,) = model.score(create_documents_df(spark, [(1, "two words")])).collect()
    assert row == (1, 3, 0, 0, pytest.approx(3 * log10(0.5), abs=0.1))


def test_outperforms_unigram_baseline_on_held_out_recorded_texts(spark, recorded):
    held_out_df = language_model_scores(spark, recorded).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )
