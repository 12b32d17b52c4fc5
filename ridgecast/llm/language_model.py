"""Text scoring with a log-bilinear language model and an add-one smoothed unigram baseline.

Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. The network predicts *symbols*
(word classes): the most frequent words have dedicated symbols, and other words are classed by suffix. A symbol's
probability is divided among its words in proportion to their exact counts, with one extra count reserved for the
unknown word. Every word in the corpus therefore has its own probability, and next-token probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    right,
    when,
)

from ridgecast.llm.batches import (
    broadcast,
    index_in,
    to_list_array,
    sizes_to_offsets,
    sanitize_utf8,
    to_struct_array,
    slice_batches,
    make_text_udf,
)
from ridgecast.llm.log_bilinear import LogBilinear, Softmax, Trainer
from ridgecast.llm.rows import deterministic_uniform
from ridgecast.llm.words import Words
from ridgecast.operators.keyed import lookup
from ridgecast.sources.workspace import materialise, short_lived_copies

# Words are never empty, so the empty string is a safe end token. Its symbol also pads the context at a text's start.
_END_TOKEN = ""
_END_SYMBOL = 0
_OTHER_SYMBOL = 1
_FIXED_SYMBOLS = 2
_SUFFIX_CHARS = 3
# Minimum frequency for a word or suffix to get a symbol, as an absolute count and as a fraction of all tokens.
_FEWEST_FOR_SYMBOL = 10
_LEAST_SHARE_FOR_SYMBOL = 1e-6
_MAX_COMMON_WORD_BYTES = 64
_SMALLEST_BATCH = 64
_LARGEST_BATCH = 4096
_WANTED_STEPS = 4000


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    The network has up to ``symbols`` symbols, and its normalisation table is quadratic in that number.
    Training runs for one epoch, with the documents split across ``rounds``. In each round, all tasks start from the
    same weights and their results are averaged. Counts for up to ``common_words`` short words are broadcast and the
    rest are joined; this setting does not affect scores.
    """

    symbols: int = 2048
    dimensions: int = 16
    rounds: int = 3
    common_words: int = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """Common ``words`` and their ``counts``, plus the words (``own``) and suffixes (``endings``) that have a symbol."""

    words: pa.Array
    counts: np.ndarray
    own: pa.Array
    endings: pa.Array

    def symbols(self, words: pa.Array) -> np.ndarray:
        word_ids = index_in(words, self.own)
        suffix_ids = index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS), self.endings
        )
        return np.select(
            [np.asarray(pc.equal(words, _END_TOKEN)), word_ids >= 0, suffix_ids >= 0],
            [
                _END_SYMBOL,
                _FIXED_SYMBOLS + word_ids,
                _FIXED_SYMBOLS + len(self.own) + suffix_ids,
            ],
            _OTHER_SYMBOL,
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics.

    ``word_counts`` covers all training tokens: ``train_tokens`` in total, with ``distinct_tokens`` distinct values.
    ``masses`` holds the total count for each symbol.
    """

    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    masses: np.ndarray
    network: LogBilinear

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and log10 probabilities.

        ``score`` comes from the model and ``base_score`` from the add-one unigram baseline. A null text is scored as
        a single end token, and texts are never truncated. There is one output row per input row, including duplicates
        and null ids. Other columns are ignored, and empty input gives empty output.
        """
        spark = documents.sparkSession
        shared = broadcast(spark, (self.lexicon, self.masses, Softmax(self.network)))
        score_udf = make_text_udf(
            lambda texts: _score_common_words(texts, *shared.value),
            "n_tokens bigint, n_known bigint, base double, score double, rare array<string>",
        )
        with short_lived_copies(spark):
            scored_df = documents.select(
                "doc_id", score_udf("text").alias("sums")
            ).select("doc_id", "sums.*")
            partial_scores = materialise(
                scored_df.withColumn("row", monotonically_increasing_id()),
                "partial-scores",
            )
            rare_counts = lookup(
                partial_scores.select("row", explode("rare").alias("word")),
                self.word_counts,
                ["word"],
                "row",
            )
            rare_sums = rare_counts.groupBy("row").agg(
                count("*").alias("rare_known"),
                F.sum(F.log10(col("count") + 1)).alias("rare_base"),
                F.sum(F.log10("count")).alias("rare_score"),
            )
            joined_df = (
                partial_scores.drop("rare")
                .join(rare_sums, "row", "left")
                .fillna(0, rare_sums.columns)
            )
            log_denominator = log10(self.train_tokens + self.distinct_tokens + 1)
            scores = joined_df.select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("rare_known")).alias("n_known"),
                (
                    col("base") + col("rare_base") - col("n_tokens") * log_denominator
                ).alias("base_score"),
                (col("score") + col("rare_score")).alias("score"),
            )
            return materialise(scores, "text-scores", keep=True)


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count and train on all tokens. With no documents, the end and unknown tokens are about equally likely."""
    texts_df = documents.select(
        deterministic_uniform("doc_id", "text").alias("draw"), sanitize_utf8()
    )
    partial_counts = texts_df.select("text").mapInArrow(
        _count_tokens, "word string, count bigint"
    )
    word_counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    end_count = F.sum(when(col("word") == _END_TOKEN, col("count")))
    num_tokens, num_distinct, end_count = (
        total or 0
        for total in word_counts.agg(F.sum("count"), count("*"), end_count).first()
    )

    lexicon, top_word_counts, suffix_counts = _build_lexicon(
        word_counts.filter(col("word") != _END_TOKEN), num_tokens, settings
    )
    other_count = num_tokens - end_count - top_word_counts.sum() - suffix_counts.sum()
    symbol_counts = np.concatenate(
        [[max(end_count, 1), other_count + 1], top_word_counts, suffix_counts + 1]
    )
    network = LogBilinear.initial(
        symbol_counts / symbol_counts.sum(), settings.dimensions
    )
    batch_size = int(
        np.clip(num_tokens // _WANTED_STEPS, _SMALLEST_BATCH, _LARGEST_BATCH)
    )
    symbol_lexicon = replace(
        lexicon, words=pa.array([], pa.string()), counts=np.zeros(0)
    )
    for round_index in range(settings.rounds):
        round_df = texts_df.filter(
            floor(col("draw") * settings.rounds) == round_index
        ).select("text")
        network = _train_round(
            round_df, symbol_lexicon, network, batch_size, round_index
        )
    scoring_lexicon = replace(
        lexicon,
        words=_append_end_token(lexicon.words),
        counts=np.append(lexicon.counts, end_count),
    )
    return LanguageModel(
        word_counts, num_tokens, num_distinct, scoring_lexicon, symbol_counts, network
    )


def _build_lexicon(
    word_counts: DataFrame, num_tokens: int, settings: ModelSettings
) -> tuple[Lexicon, np.ndarray, np.ndarray]:
    """Return the lexicon and the counts of the words and suffixes that have a symbol."""
    short_words_df = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    top_k = (settings.symbols - _FIXED_SYMBOLS) // 2
    min_count = max(_FEWEST_FOR_SYMBOL, num_tokens * _LEAST_SHARE_FOR_SYMBOL)
    top_words, top_word_counts = _get_most_frequent(short_words_df, top_k, min_count)
    remaining_df = word_counts.filter(~col("word").isin(top_words.to_pylist()))
    suffixes_df = remaining_df.groupBy(
        right("word", lit(_SUFFIX_CHARS)).alias("word")
    ).agg(F.sum("count").alias("count"))
    suffixes, suffix_counts = _get_most_frequent(suffixes_df, top_k, min_count)

    # Derive a count threshold from a small histogram so that only the retained words are collected to the driver.
    count_bucket = floor(log2("count") * 8)
    histogram = sorted(
        short_words_df.groupBy(count_bucket).count().collect(), reverse=True
    )
    within_limit = (
        np.cumsum([num_words for _, num_words in histogram]) <= settings.common_words
    )
    common_words = short_words_df.filter(
        count_bucket
        > (-1 if within_limit.all() else histogram[within_limit.argmin()][0])
    ).toArrow()
    return (
        Lexicon(
            common_words["word"].combine_chunks(),
            common_words["count"].to_numpy(),
            top_words,
            suffixes,
        ),
        top_word_counts,
        suffix_counts,
    )


def _get_most_frequent(
    counts: DataFrame, limit: int, min_count: float
) -> tuple[pa.Array, np.ndarray]:
    top = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    return top["word"].combine_chunks(), top["count"].to_numpy()


def _append_end_token(words: pa.Array) -> pa.Array:
    return pa.concat_arrays([words.cast(pa.string()), pa.array([_END_TOKEN])])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the tokens' dictionary codes, the dictionary of unique tokens, and each text's token offsets."""
    words = Words.of(texts)
    codes, unique_words = words.coded()
    return (
        np.insert(codes, words.bounds[1:], len(unique_words)),
        _append_end_token(unique_words),
        sizes_to_offsets(words.counts + 1),
    )


def _build_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Return one row per symbol: the two preceding symbols in its text, then the symbol itself."""
    padded = np.concatenate([np.full(2, _END_SYMBOL, symbols.dtype), symbols])
    prev2, prev1 = padded[:-2], padded[1:-1]
    return np.column_stack(
        [np.where(prev1 == _END_SYMBOL, _END_SYMBOL, prev2), prev1, symbols]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        codes, unique_tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch({"word": unique_tokens, "count": np.bincount(codes)})


def _train_round(
    texts_df: DataFrame,
    lexicon: Lexicon,
    network: LogBilinear,
    batch_size: int,
    round_index: int,
) -> LogBilinear:
    """Train on each partition independently, then average the parameters, weighted by partition token count."""
    shared = broadcast(texts_df.sparkSession, (lexicon, network))
    weights_df = texts_df.mapInArrow(
        partial(_train_partition, shared, batch_size, round_index),
        "cell int, weight float, tokens double",
    )
    weighted_mean = (
        (F.sum(col("weight") * col("tokens")) / F.sum("tokens"))
        .cast("float")
        .alias("weight")
    )
    averaged = weights_df.groupBy("cell").agg(weighted_mean).toArrow().sort_by("cell")
    shared.unpersist()
    return (
        replace(network, weights=averaged["weight"].to_numpy())
        if len(averaged)
        else network
    )


def _train_partition(
    shared: Broadcast, batch_size: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon, network = shared.value
    trainer = Trainer(network, batch_size, (seed, TaskContext.get().partitionId()))
    num_tokens = 0.0
    for batch in slice_batches(batches):
        codes, unique_tokens, _ = _tokenize(batch["text"])
        trainer.learn(_build_trigrams(lexicon.symbols(unique_tokens)[codes]))
        num_tokens += len(codes)
    if num_tokens:
        weights = trainer.model.weights
        weight_indices = np.arange(len(weights), dtype=np.int32)
        yield pa.record_batch(
            {
                "cell": weight_indices,
                "weight": weights,
                "tokens": np.full(len(weights), num_tokens),
            }
        )


def _score_common_words(
    texts: pa.Array, lexicon: Lexicon, symbol_counts: np.ndarray, softmax: Softmax
) -> pa.Array:
    """Compute partial scores per text. Words not in the lexicon are scored as unknown and returned in ``rare``."""
    codes, unique_tokens, offsets = _tokenize(texts)
    lexicon_indices = index_in(unique_tokens, lexicon.words)
    counts = np.where(lexicon_indices >= 0, lexicon.counts[lexicon_indices], 0)
    symbols = lexicon.symbols(unique_tokens)
    log_prob_given_symbol = np.log10(np.maximum(counts, 1) / symbol_counts[symbols])
    is_rare = (lexicon_indices < 0)[codes]
    sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=sum_per_text((counts > 0)[codes], dtype=np.int64),
        base=sum_per_text(np.log10(counts + 1)[codes]),
        score=sum_per_text(
            softmax.log_probabilities(_build_trigrams(symbols[codes])) / np.log(10)
            + log_prob_given_symbol[codes]
        ),
        rare=to_list_array(
            unique_tokens.take(codes[is_rare]),
            sizes_to_offsets(sum_per_text(is_rare, dtype=np.int64)),
        ),
    )
