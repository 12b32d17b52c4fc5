"""A document quality classifier that co-trains a text view and a page view, following Blum and Mitchell (1998)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from ridgecast.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    to_struct_array,
    make_text_udf,
)
from ridgecast.llm.page_features import (
    NUM_PAGE_FEATURES,
    NUM_TEXT_FEATURES,
    extract_page_features,
    extract_text_features,
)
from ridgecast.llm.rows import deterministic_uniform
from ridgecast.operators.keyed import lookup
from ridgecast.sources.workspace import materialise, short_lived_copies

_SCORES_SCHEMA = "text_score double, page_score double, score double"
_NUM_FEATURES = NUM_TEXT_FEATURES + NUM_PAGE_FEATURES
# (feature slice, L2 penalty) for the text view and the page view.
_VIEWS = (
    (slice(0, NUM_TEXT_FEATURES), 0.02),
    (slice(NUM_TEXT_FEATURES, _NUM_FEATURES), 1.0),
)
_NUM_FOLDS = 4
_BLEND_PENALTY = 0.1


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. The views are fitted on a random sample of up to ``max_labelled`` labelled documents.

    In each of the ``rounds``, both views score every unlabelled document. Predictions that reach ``confidence`` in one
    view are sampled as pseudo-labels for the other. The sample size increases by ``growth`` per round.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    growth: int = 2_000
    confidence: float = 0.97


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: both ``views`` predict calibrated log odds of good quality, and ``blend`` combines them.

    ``exchanged`` records how many pseudo-labels the text view and the page view received in each round.
    """

    views: tuple[LinearModel, ...]
    blend: LinearModel
    exchanged: tuple[tuple[int, ...], ...] = ()

    def scores(self) -> Column:
        """Return a struct of the three probabilities, computed from ``text``, ``source``, ``lang`` and ``n_chars``."""
        return make_text_udf(
            lambda *columns: self.probabilities(_extract_packed_features(*columns)),
            _SCORES_SCHEMA,
        )(*_input_columns())

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return log odds with one row per document and one column per view."""
        return np.column_stack(
            [
                view(features[:, feature_slice])
                for view, (feature_slice, _) in zip(self.views, _VIEWS, strict=True)
            ]
        )

    def probabilities(self, packed: pa.Array) -> pa.Array:
        logits = self.log_odds(_unpack_features(packed))
        text_score, page_score = _sigmoid(logits).T
        return to_struct_array(
            text_score=text_score,
            page_score=page_score,
            score=_sigmoid(self.blend(logits)),
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and predict each row's probability of good quality.

    Returns ``doc_id``, the per-view ``text_score`` and ``page_score``, and the combined ``score``. A null ``source``,
    ``lang`` or ``n_chars`` is treated as a distinct value. Null labels and labels for unknown documents are ignored,
    and multiple labels for one document are averaged. With no labels, all scores are 0.5.

    Null text is scored as empty, and long text is not truncated. Duplicate rows get equal scores, rows with a null id
    are treated as unlabelled, other columns are ignored, and empty input returns an empty result.
    """
    with short_lived_copies(documents.sparkSession):
        examples = _build_examples(documents, labels)
        model = _co_train(examples, settings)
        scores = arrow_udf(lambda packed: model.probabilities(packed), _SCORES_SCHEMA)(
            "features"
        ).alias("scores")
        return materialise(
            examples.select("doc_id", scores).select("doc_id", "scores.*"),
            "quality",
            keep=True,
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train and return the model used by ``score_quality``, so that it can score other documents."""
    with short_lived_copies(documents.sparkSession):
        return _co_train(_build_examples(documents, labels), settings)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``threshold``, with all columns. Scoring is map-side, so no text is shuffled."""
    return documents.filter(model.scores().score >= threshold)


def _input_columns() -> list[Column]:
    return [
        col("text"),
        col("source").cast("string"),
        col("lang").cast("string"),
        col("n_chars").cast("long"),
    ]


def _extract_packed_features(texts: pa.Array, *page: pa.Array) -> pa.Array:
    values = np.hstack(
        [extract_text_features(texts), extract_page_features(texts, *page)]
    ).astype(np.float16)
    return to_binary_array(values, np.arange(len(texts) + 1) * _NUM_FEATURES)


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return (
        flatten_to_bytes(packed)[0]
        .view(np.float16)
        .reshape(-1, _NUM_FEATURES)
        .astype(float)
    )


def _build_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's packed ``features``, pseudo-random sampling key ``draw``, and nullable ``label``."""
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    mean_labels = materialise(
        labels_by_doc.agg(avg(col("quality").cast("double")).alias("label")), "labels"
    )
    features = make_text_udf(_extract_packed_features, "binary")(*_input_columns())
    doc_features = documents.select(
        "doc_id",
        deterministic_uniform("doc_id", "text").alias("draw"),
        features.alias("features"),
    )
    return materialise(
        lookup(doc_features, mean_labels, ["doc_id"], spread_by="draw", how="left"),
        "quality-features",
    )


def _co_train(examples: DataFrame, settings: CoTrainingSettings) -> QualityModel:
    features, labels = _collect_sample(
        examples.filter(col("label").isNotNull()), settings.max_labelled
    )
    pseudo_labelled = [(features[:0], labels[:0])] * len(_VIEWS)
    model = _fit(features, labels, pseudo_labelled)
    logit_threshold = np.log(settings.confidence / (1 - settings.confidence))
    pseudo_label_counts = []
    for round_number in range(1, settings.rounds + 1):
        confident = examples.filter(col("label").isNull()).filter(
            _is_either_view_confident(model, logit_threshold)
        )
        candidates, _ = _collect_sample(confident, round_number * settings.growth)
        other_view_logits = model.log_odds(candidates).T[::-1]
        pseudo_labelled = [
            (
                candidates[abs(logits) >= logit_threshold],
                logits[abs(logits) >= logit_threshold] > 0,
            )
            for logits in other_view_logits
        ]
        pseudo_label_counts.append(
            tuple(len(pseudo_labels) for _, pseudo_labels in pseudo_labelled)
        )
        model = _fit(features, labels, pseudo_labelled)
    return QualityModel(model.views, model.blend, tuple(pseudo_label_counts))


def _is_either_view_confident(model: QualityModel, logit_threshold: float) -> Column:
    def is_confident(packed: pa.Array) -> pa.Array:
        return pa.array(
            abs(model.log_odds(_unpack_features(packed))).max(axis=1) >= logit_threshold
        )

    return arrow_udf(is_confident, "boolean")("features")


def _collect_sample(examples: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of up to ``limit`` random rows. Other rows are filtered out on the executors."""
    sampled = examples.filter(col("draw") * examples.count() < limit)
    rows = sampled.orderBy("draw").limit(limit).select("features", "label").toArrow()
    return _unpack_features(rows["features"].combine_chunks()), rows["label"].to_numpy()


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    pseudo_labelled: list[tuple[np.ndarray, np.ndarray]],
) -> QualityModel:
    """Fit each view on the labelled examples plus its pseudo-labelled examples.

    Calibration and blending use only true labels and their out-of-fold predictions. As in Platt (1999), the
    targets are smoothed away from 0 and 1, so that perfectly separable classes still get finite log odds.
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    views, out_of_fold_logits = [], []
    for (feature_slice, penalty), (pseudo_features, pseudo_labels) in zip(
        _VIEWS, pseudo_labelled, strict=True
    ):
        x = np.vstack([features, pseudo_features])[:, feature_slice]
        y = np.concatenate([labels, pseudo_labels])
        full_model = _fit_logistic_regression(x, y, penalty)
        margins = np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            held_out = np.flatnonzero(folds == fold)
            margins[held_out] = _fit_logistic_regression(
                np.delete(x, held_out, 0), np.delete(y, held_out), penalty
            )(x[held_out])
        calibrator = _fit_logistic_regression(margins[:, None], targets, _BLEND_PENALTY)
        views.append(
            LinearModel(
                full_model.weights * calibrator.weights,
                calibrator(np.array([full_model.bias])),
            )
        )
        out_of_fold_logits.append(calibrator(margins[:, None]))
    return QualityModel(
        tuple(views),
        _fit_logistic_regression(
            np.column_stack(out_of_fold_logits), targets, _BLEND_PENALTY
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float, max_iterations: int = 30
) -> LinearModel:
    """Fit L2-regularised logistic regression by Newton's method, halving any step that would increase the loss."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), penalty / 100)

    def loss(weights: np.ndarray) -> float:
        logits = x @ weights
        return np.logaddexp(0, logits).sum() - targets @ logits + ridge @ weights**2 / 2

    weights = np.zeros(x.shape[1])
    for _ in range(max_iterations):
        predicted = _sigmoid(x @ weights)
        scaled = x * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + np.diag(ridge),
            x.T @ (predicted - targets) + ridge * weights,
        )
        if abs(step).max() < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
