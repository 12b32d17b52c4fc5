"""Deduplicate and join by key while handling data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

_MIN_HOT_KEY_ROWS = 256
_HIGH_COMPRESSION = 50
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def deduplicate_by_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. ``order_by`` must be unique; null keys compare equal."""
    return _deduplicate_by_key(df, key, order_by, asc, min_by)


def keep_latest_by_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. ``order_by`` must be unique; null keys compare equal."""
    return _deduplicate_by_key(df, key, order_by, desc, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    sort_fn: Callable,
    agg_fn: Callable,
) -> DataFrame:
    """Deduplicate by aggregation or window. Both drop duplicates before the shuffle and allow column pruning."""
    value_types = {name: dtype for name, dtype in df.dtypes if name not in key}
    if all(dtype in _FIXED_WIDTH_TYPES for dtype in value_types.values()):
        return (
            df.groupBy(*key)
            .agg(*(agg_fn(name, order_by).alias(name) for name in value_types))
            .select(df.columns)
        )
    # Strings cannot use hash aggregation, so sort instead. Sorting on the key hash first resolves most comparisons.
    hashed = df.withColumn("key_hash", xxhash64(*key))
    return top_n_per_key(hashed, ["key_hash", *key], [sort_fn(order_by)], 1).drop(
        "key_hash", "place"
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the keys that exceed one task's share of the rows, and the number of salt buckets to use for them."""

    hashes: tuple[int, ...]
    parts: int

    @classmethod
    def among(cls, df: DataFrame, key_hash: Column) -> SkewedKeys:
        """Detect hot keys in one pass. Only their counts and the total are collected, bounded by the task count."""
        num_tasks = get_shuffle_parallelism(df.sparkSession)
        # The rollup adds the total row count under a null key.
        counts = (
            df.select(key_hash.alias("key"))
            .rollup("key")
            .count()
            .filter(col("count") > _MIN_HOT_KEY_ROWS)
        )
        hot_counts = dict(
            counts.filter(
                col("count") * num_tasks > counts.select(F.max("count")).scalar()
            ).collect()
        )
        rows_per_task = max(hot_counts.pop(None, 0) / num_tasks, _MIN_HOT_KEY_ROWS)
        return cls(
            tuple(sorted(hot_counts)),
            ceil(2 * max(hot_counts.values(), default=0) / rows_per_task),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def hold(self, key_hash: Column) -> Column:
        return key_hash.isin(*self.hashes) if self else lit(False)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension table with one or a few rows per key and any number of keys.

    The dimension is broadcast only if it fits within the session's broadcast threshold. Spark overestimates the
    size of derived tables, so ``materialise`` them first. If it is too large, the fact keys are counted and only
    hot keys are salted. The salt is a hash of the ``spread_by`` column, so it is deterministic across task retries.
    """
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    fact_types = dict(facts.dtypes)
    key_hash = xxhash64(*(col(name).cast(fact_types[name]) for name in on))
    skewed_keys = SkewedKeys.among(facts, key_hash)
    # Without the merge hint, Spark might still broadcast the dimension based on its file size.
    if not skewed_keys:
        return facts.join(dimension.hint("merge"), list(on), how)
    num_buckets = when(skewed_keys.hold(key_hash), skewed_keys.parts).otherwise(1)
    salted_dimension = dimension.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_facts = facts.withColumn("salt", pmod(F.hash(spread_by), num_buckets))
    return salted_facts.join(salted_dimension.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether the size is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate starts from compressed files, so unless it is far below the threshold the rows are counted too.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > threshold:
        return False
    return (
        estimated_bytes * _HIGH_COMPRESSION <= threshold
        or df.count() * df._jdf.schema().defaultSize() <= threshold
    )


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition ``df`` across all cores before work that is expensive relative to the input size.

    The explicit partition count stops adaptive query execution from coalescing a small input into a few tasks.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *key)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use after a shuffle."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop filter pushdown from evaluating the expensive expression twice."""
    return df.withColumn(name, explode(array(expr)))
