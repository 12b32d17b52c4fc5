"""Row keys and lookups for document tables whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from ridgecast.operators.keyed import can_broadcast, top_n_per_key


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text_or_empty(), 256))


def document_key() -> Column:
    """Return a key that identifies a document across passes, regardless of row order. Null ids sort last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", text_digest().alias("digest")
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def join_first_match(
    df: DataFrame, lookup_df: DataFrame, key: str, order_by: Column
) -> DataFrame:
    """Join each row of the materialised ``lookup_df`` to its first match in ``df``, ranked by ``order_by``.

    ``df`` may be wide. It is shuffled once, after map-side deduplication on the join key. If ``lookup_df`` is
    small enough to broadcast, only matching rows are shuffled.
    """
    # Align the key types: even a nullability mismatch would make the join cast the key and trigger a second shuffle.
    df = df.withColumn(key, col(key).cast(lookup_df.schema[key].dataType))
    if can_broadcast(lookup_df):
        return top_n_per_key(
            df.join(broadcast(lookup_df), key), [key], [order_by], 1
        ).drop("place")
    return (
        top_n_per_key(df, [key], [order_by], 1)
        .drop("place")
        .join(lookup_df.hint("merge"), key)
    )


def lookup_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return one document row, with all its columns, for each distinct ``address`` in ``document_keys``."""
    keyed_documents = documents.select(
        document_key().alias("address"),
        struct("*").dropFields("text").cast("string").alias("tie_break"),
        struct("*").alias("document"),
    )
    return join_first_match(
        keyed_documents, document_keys, "address", col("tie_break")
    ).select("document.*")
