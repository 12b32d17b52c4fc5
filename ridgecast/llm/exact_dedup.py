"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Fixed-size blocks are sorted and assigned ids. Adjacent pairs of ids are then sorted and assigned new ids, repeating
until each document has a single id. Hashes are used only for partitioning: two values get the same id if and only if
they are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from ridgecast.llm.rows import document_key, lookup_documents, text_or_empty
from ridgecast.operators.keyed import SkewedKeys, lookup
from ridgecast.sources.workspace import materialise, short_lived_copies

BLOCK_BYTES = 2048
_WHITESPACE = " \t\n\v\f\r"
_NUM_BUCKETS = 1 << 20
_MAX_LEVELS = 32


def remove_whitespace(text: Column) -> Column:
    return reduce(
        lambda acc, character: replace(acc, lit(character)), _WHITESPACE, text
    )


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace. Null text is treated as empty.

    Returns one row per input row with its ``doc_id``, the retained row's id as ``keep_id``, ``group_size``, a ``kept``
    flag, the ``text_sha256`` of the normalised text, and ``identity``, a group id that is unique within this call.
    The row with the most code points is kept, with ties broken by the lowest ``doc_id`` (nulls last). Only one copy of
    identical rows is kept. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    with short_lived_copies(documents.sparkSession):
        members = _assign_content_ids(documents, block_bytes)
        grouped = lookup(
            members,
            _aggregate_duplicate_groups(members),
            ["identity"],
            spread_by="member",
        ).select(
            col("document.address.doc_id").alias("doc_id"),
            col("keeper.document.address.doc_id").alias("keep_id"),
            "group_size",
            (col("member") == col("keeper.member")).alias("kept"),
            lower(F.hex("document.content_digest")).alias("text_sha256"),
            "identity",
        )
        return materialise(grouped, "exact-duplicates", keep=True)


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the input rows, with all their columns, that ``find_exact_duplicates`` marks as kept."""
    with short_lived_copies(documents.sparkSession):
        retained_keys = _aggregate_duplicate_groups(
            _assign_content_ids(documents, block_bytes)
        ).select("keeper.document.address")
        return lookup_documents(
            documents, materialise(retained_keys, "kept-documents", keep=True)
        )


def _aggregate_duplicate_groups(members: DataFrame) -> DataFrame:
    canonical_row = F.min(struct("document", "member")).alias("keeper")
    return members.groupBy("identity").agg(
        canonical_row, count("*").alias("group_size")
    )


def _assign_content_ids(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each row's ``document`` (sortable by retention priority), row id ``member`` and content id ``identity``."""
    blocks = _split_into_blocks(documents, block_bytes)
    skewed_keys = SkewedKeys.among(blocks, xxhash64("value"))
    levels = [
        _assign_value_ids(
            blocks.withColumn("hot", skewed_keys.hold(xxhash64("value"))),
            skewed_keys.parts,
        )
    ]
    for _ in range((levels[0].agg(F.max("last")).first()[0] or 0).bit_length()):
        levels.append(
            _assign_value_ids(
                _pair_adjacent_ids(levels[-1].filter("last > 0")), skewed_keys.parts
            )
        )

    # Identical documents have the same number of blocks, so they reduce to a single id at the same level.
    ids_by_level = [
        value_ids.filter("last = 0").select(
            "document", (col("name") * _MAX_LEVELS + level).alias("identity")
        )
        for level, value_ids in enumerate(levels)
    ]
    # Pairing collapses duplicate rows. Restore them by joining to the first blocks, of which there is one per input row.
    content_ids = reduce(
        DataFrame.unionByName, ids_by_level[1:], ids_by_level[0].limit(0)
    )
    first_blocks = (
        levels[0].filter("position = 0 AND last > 0").select("document", "serial")
    )
    restored = lookup(first_blocks, content_ids, ["document"], spread_by="serial").drop(
        "serial"
    )
    return materialise(
        ids_by_level[0]
        .unionByName(restored)
        .withColumn("member", monotonically_increasing_id()),
        "named",
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split each ``document`` into blocks, each a ``value`` at a ``position`` from 0 to ``last``. Empty text yields one block."""
    normalised = documents.select(
        (-length(text_or_empty())).alias("shortness"),
        document_key().alias("address"),
        remove_whitespace(text_or_empty()).cast("binary").alias("content"),
    )
    with_last_position = normalised.select(
        struct(
            "shortness", "address", unhex(sha2("content", 256)).alias("content_digest")
        ).alias("document"),
        expr(f"int((length(content) - 1) div {block_bytes})").alias("last"),
        "content",
    ).withColumn("last", greatest("last", lit(0)))
    value = substring("content", col("position") * block_bytes + 1, lit(block_bytes))
    exploded = with_last_position.withColumn(
        "position", explode(sequence(lit(0), "last"))
    )
    return exploded.select("document", "last", "position", value.alias("value"))


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Build the next level's values by pairing each even-position id with the next id, or with null at the end.

    A pair is no more frequent than its rarer id, so it is a hot key only if both ids are.
    """
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_positions = (
        shiftright(column, 1).alias(column) for column in ("last", "position")
    )
    return value_ids.groupBy("document", *parent_positions).agg(
        struct(left.alias("left"), right.alias("right")).alias("value"),
        bool_and("hot").alias("hot"),
    )


def _assign_value_ids(df: DataFrame, num_salts: int) -> DataFrame:
    """Replace each ``value`` with an id (``name``) derived from its hash bucket and its dense rank within the bucket.

    Hot values are salted across several buckets to avoid skew, then mapped to the lowest id they were assigned.
    """
    salt = when(
        col("hot"),
        pmod(F.hash("document", "position", spark_partition_id()), max(num_salts, 1)),
    )
    bucketed = df.withColumn("bucket", pmod(xxhash64("value", salt), _NUM_BUCKETS))
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("bigint")
    )
    ranked = bucketed.withColumns(
        {
            "name": rank * _NUM_BUCKETS + col("bucket"),
            "value": when(col("hot"), bucketed.value),
        }
    )
    with_ids = materialise(
        ranked.drop("bucket").withColumn("serial", monotonically_increasing_id()),
        "names",
    )
    if not num_salts:
        return with_ids.drop("value")
    salted_ids = with_ids.filter("hot").select("value", "name").distinct()
    canonical_ids = salted_ids.select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    joined = with_ids.drop("value").join(
        materialise(canonical_ids.filter("agreed < name"), "agreed-names"),
        "name",
        "left",
    )
    return joined.withColumn("name", coalesce("agreed", "name")).drop("agreed")
