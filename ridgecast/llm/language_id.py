"""Language identification with unigram models over a fixed subword vocabulary, marginalised over all segmentations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from ridgecast.llm.batches import (
    broadcast,
    sizes_to_parent_indices,
    sanitize_utf8,
    to_struct_array,
    slice_batches,
    slice_by_bytes,
    make_text_udf,
)
from ridgecast.llm.lattice import Lattice, PieceVocabulary
from ridgecast.llm.rows import deterministic_uniform
from ridgecast.llm.words import ALPHABETIC, WordCache, Words
from ridgecast.operators.keyed import spread
from ridgecast.sources.workspace import materialise, short_lived_copies

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Fraction of each language's probability mass that is distributed uniformly, so an unseen piece favours no language.
_SMOOTHING = 0.01
_LATTICE_BYTES = 256 << 10


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier holding a log prior and a row of piece log probabilities for each language."""

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    _memo: WordCache = field(default_factory=WordCache, init=False, repr=False)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most probable language (``lang_pred``) and its posterior (``score``).

        Predictions use the full text and no other column. If the text is null or has no letters, or if the model has
        no languages, the result is ``und`` with a score of 0. Ties are broken alphabetically.
        There is one output row per input row, including duplicates and null ids, so empty input gives empty output.
        """
        shared = broadcast(documents.sparkSession, self)
        predict_udf = make_text_udf(
            lambda texts: shared.value.predict(texts), "lang_pred string, score double"
        )
        return documents.select("doc_id", predict_udf("text").alias("guess")).select(
            "doc_id", "guess.*"
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            log_joint = (self.log_likelihoods(texts) + self.log_priors)[has_letters]
            label_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(lang_pred=labels.take(label_ids), score=scores)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods by text and language. No piece spans two words, so they are sums over words."""
        words = Words.of(texts, ALPHABETIC)
        codes, unique_words = words.coded()
        scores = (
            self._memo.get(unique_words, self._score_words)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        text_indices = sizes_to_parent_indices(words.counts)
        return np.column_stack(
            [
                np.bincount(text_indices, column[codes], len(texts))
                for column in scores.T
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for rows in slice_by_bytes(words, _LATTICE_BYTES):
            lattice = Lattice(self.vocabulary, pc.utf8_lower(words[rows]))
            scores[rows] = np.column_stack(
                [
                    lattice.log_likelihoods(log_probs)
                    for log_probs in self.log_probabilities
                ]
            )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def train_language_identifier(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    documents_per_language: int = 5_000,
    rounds: int = 3,
) -> LanguageIdentifier:
    """Fit each language's piece probabilities with ``rounds`` iterations of expectation-maximisation (EM).

    Only rows with a non-null ``text`` and ``lang`` are used, and priors are estimated from all of them. Pieces are
    fitted on full texts, after randomly downsampling any language with more than ``documents_per_language`` rows to
    that expected size. Case is ignored, and ASCII digits and punctuation are treated as whitespace.
    """
    spark = documents.sparkSession
    labelled_df = documents.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    uniform_log_probs = np.full(
        (len(doc_counts), len(vocabulary)), -np.log(len(vocabulary))
    )
    model = LanguageIdentifier(
        vocabulary, tuple(doc_counts), log_priors, uniform_log_probs
    )
    if not doc_counts:
        return model

    language_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    is_sampled = (
        deterministic_uniform("doc_id", "text")
        * get(lit(list(doc_counts.values())), language_id)
        < documents_per_language
    )
    sample_df = labelled_df.filter(is_sampled).select(
        language_id.alias("language"), sanitize_utf8()
    )
    partial_counts = sample_df.mapInArrow(
        _count_words, "language int, word string, count bigint"
    )
    with short_lived_copies(spark):
        merged_counts = (
            spread(partial_counts, "word")
            .groupBy("language", "word")
            .agg(F.sum("count").alias("count"))
        )
        word_counts = materialise(merged_counts, "language-words")
        for _ in range(rounds):
            model = _run_em_iteration(model, word_counts)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], ALPHABETIC)
        codes, unique_words = words.coded()
        word_languages = np.repeat(batch["language"].to_numpy(), words.counts)
        pair_keys, counts = np.unique(
            codes.astype(np.int64) * MAX_LANGUAGES + word_languages, return_counts=True
        )
        word_ids, language_ids = np.divmod(pair_keys, MAX_LANGUAGES)
        yield pa.record_batch(
            {
                "language": language_ids.astype(np.int32),
                "word": unique_words.take(word_ids),
                "count": counts,
            }
        )


def _run_em_iteration(
    model: LanguageIdentifier, word_counts: DataFrame
) -> LanguageIdentifier:
    """Run one EM iteration: sum expected piece counts across partitions, then normalise and smooth them."""
    shared = broadcast(word_counts.sparkSession, model)
    partial_counts = word_counts.mapInArrow(
        partial(_compute_expected_counts, shared), "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    shared.unpersist()
    expected_counts = np.zeros_like(model.log_probabilities)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probs = expected_counts / np.maximum(expected_counts.sum(axis=1, keepdims=True), 1)
    return replace(
        model,
        log_probabilities=np.log(
            (1 - _SMOOTHING) * probs + _SMOOTHING / len(model.vocabulary)
        ),
    )


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    expected_counts = np.zeros_like(model.log_probabilities)
    for batch in slice_batches(batches, "word", _LATTICE_BYTES):
        for language_id in pc.unique(batch["language"]).to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language_id))
            lattice = Lattice(model.vocabulary, pc.utf8_lower(language_batch["word"]))
            expected_counts[language_id] += lattice.expected_counts(
                model.log_probabilities[language_id], language_batch["count"].to_numpy()
            )
    flat_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": flat_indices, "uses": expected_counts.flat[flat_indices]}
    )
