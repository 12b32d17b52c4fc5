"""Run the operators with production settings on a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from ridgecast.llm.decontamination import find_contamination
from ridgecast.llm.encoding import TextEncoder, resolve_tokenizer_path
from ridgecast.llm.exact_dedup import find_exact_duplicates
from ridgecast.llm.language_id import train_language_identifier
from ridgecast.llm.language_model import train_language_model
from ridgecast.llm.lattice import PieceVocabulary
from ridgecast.llm.packing import concatenate_and_chunk
from ridgecast.llm.quality import score_quality
from ridgecast.llm.simhash import find_near_duplicates
from ridgecast.llm.token_counts import count_tokens
from ridgecast.llm.token_shards import ShardLayout, write_token_shards
from ridgecast.sources.workspace import scratch_folder

TRAINING_VOCABULARY = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1
QUALITY_THRESHOLD = 0.5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir))


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    documents = read_table(spark, data_dir)
    held_out = _is_held_out(4)
    vocabulary = PieceVocabulary.from_sentencepiece(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    predictions = train_language_identifier(
        documents.filter(~held_out), vocabulary
    ).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word-shingle SimHash and its component's minimum id, at Hamming distance <= 3."""
    components = find_near_duplicates(read_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as best-fit shards of 2,048 token ids per row and return each document piece's location."""
    shard_dir = output_dir or scratch_folder(spark, "token-shards")
    return write_token_shards(
        read_table(spark, data_dir),
        shard_dir,
        load_training_encoder(tokenizer_dir),
        ShardLayout(END_ID),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, page and combined quality scores, with ``kept`` set if it meets the threshold."""
    scores = score_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scores.withColumn("kept", col("score") >= QUALITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark: matched words, items and the longest match."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    longest_match = array_min(
        transform(
            "matches",
            lambda match: struct((-match.length).alias("less"), match.alias("at")),
        )
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        zeroifnull(longest_match.at.length).alias("longest_match"),
        longest_match.at.start.alias("longest_match_start"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("identity")


def token_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the segment tree used to update it incrementally after edits."""
    return count_tokens(
        read_table(spark, data_dir), load_training_encoder(tokenizer_dir)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Concatenate and chunk the documents into 2,048-token sequences and return each document piece's location."""
    return compute_piece_checksums(
        concatenate_and_chunk(
            read_table(spark, data_dir), load_training_encoder(tokenizer_dir), END_ID
        )
    )


def compute_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each piece's boundaries, a CRC32 checksum of its token ids, and any ``extra_columns``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with a seventh of the documents ``held_out`` from training."""
    documents = read_table(spark, data_dir)
    held_out = _is_held_out(7)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to fold 2. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )
