"""Tests that the skew-resistant operators match their naive, single-window equivalents."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when, xxhash64

from ridgecast.functions.times import DAY, HOUR, MICROSECOND
from ridgecast.operators.keyed import (
    SkewedKeys,
    deduplicate_by_key,
    keep_latest_by_key,
    lookup,
)
from ridgecast.operators.timeline import (
    TrailingWindow,
    with_preceding_max,
    with_previous_row,
)
from ridgecast.session import temporary_settings
from tests.support import at, create_df, collect_sorted

SCHEMA = "key string, time timestamp_ntz, value double"


@pytest.fixture(scope="module")
def series():
    """Return two sorted time series with multi-day gaps and timestamps on or just after time bucket boundaries."""
    rng = Random(5)
    hours = [hour for hour in range(24 * 12) if not 100 < hour < 190]
    start = at("2025-03-05")
    return sorted(
        (
            key,
            start + hour * HOUR + rng.choice([0, 0, 1]) * MICROSECOND,
            rng.choice([0.1, 0.2, 7, None]),
        )
        for key, count in (("dense", 150), ("sparse", 9))
        for hour in rng.sample(hours, count)
    )


def get_preceding_rows(series, row):
    return [other for other in series if other[0] == row[0] and other[1] < row[1]]


def test_deduplication_preserves_entire_rows_including_nulls(spark):
    duplicates_df = create_df(
        spark,
        "key string, seq int, value double",
        [(None, 2, 1.0), (None, 1, None), ("a", 3, 2.0)],
    )
    assert collect_sorted(deduplicate_by_key(duplicates_df, ["key"], "seq")) == [
        (None, 1, None),
        ("a", 3, 2.0),
    ]
    assert collect_sorted(keep_latest_by_key(duplicates_df, ["key"], "seq")) == [
        (None, 2, 1.0),
        ("a", 3, 2.0),
    ]


def test_lookup_salts_skewed_key_when_too_large_to_broadcast(spark):
    facts_df = spark.range(4_000).withColumn(
        "key", when(col("id") < 3_990, 0).otherwise(col("id"))
    )
    lookup_df = create_df(
        spark, "key bigint, name string", [(0, "hot"), (3_995, "rare")]
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        salted_df = lookup(facts_df, lookup_df, ["key"], spread_by="id", how="left")
        partition_sizes = [
            row["count"]
            for row in salted_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1_500
    assert collect_sorted(salted_df) == collect_sorted(
        facts_df.join(lookup_df, "key", "left")
    )


def test_only_keys_exceeding_rows_per_task_are_skewed(spark):
    skewed_df = spark.range(9_000).select(
        xxhash64(greatest("id", lit(3_000))).alias("key")
    )
    skewed_key_hash = spark.range(3_000, 3_001).select(xxhash64("id")).first()[0]
    assert SkewedKeys.among(skewed_df, col("key")).hashes == (skewed_key_hash,)
    assert not SkewedKeys.among(spark.range(9_000), xxhash64(col("id") % 500))


def test_previous_row_is_found_across_days_and_gaps(spark, series):
    result_df = with_previous_row(
        create_df(spark, SCHEMA, series), ["key"], "time", "value"
    )
    expected = [
        (
            *row,
            next(
                (other[1:] for other in reversed(get_preceding_rows(series, row))), None
            ),
        )
        for row in series
    ]
    assert collect_sorted(result_df) == expected


def test_preceding_max_propagates_across_time_buckets(spark, series):
    trend_rows = [
        (key, time, (value or 0) + index / 10)
        for index, (key, time, value) in enumerate(series)
    ]
    result_df = with_preceding_max(
        create_df(spark, SCHEMA, trend_rows), ["key"], "time", "value"
    )
    assert collect_sorted(result_df) == [
        (
            *row,
            max(
                (other[2] for other in get_preceding_rows(trend_rows, row)),
                default=None,
            ),
        )
        for row in trend_rows
    ]


def test_trailing_aggregates_match_brute_force_scan(spark, series):
    def compute_expected(row):
        window_rows = [
            other
            for other in [*get_preceding_rows(series, row), row]
            if other[1] > row[1] - DAY
        ]
        amounts = [
            Decimal(str(other[2])) for other in window_rows if other[2] is not None
        ]
        day_before = next(
            (
                other[2]
                for other in get_preceding_rows(series, row)
                if other[1] == row[1] - DAY
            ),
            None,
        )
        return *row, float(sum(amounts)) if amounts else None, len(amounts), day_before

    window = TrailingWindow(["key"], "time", DAY)
    result_df = window.apply(
        create_df(spark, SCHEMA, series),
        total=window.exact_sum("value", DAY),
        amounts=window.count("value", DAY),
        day_before=window.value_before("value", DAY),
    )
    assert collect_sorted(result_df) == [compute_expected(row) for row in series]


def test_trailing_sum_is_exact_after_large_value_leaves_window(spark):
    rows = [
        ("a", at("2025-01-01") + 20 * index * HOUR, value)
        for index, value in enumerate([1e300, 0.1, 0.2])
    ]
    window = TrailingWindow(["key"], "time", DAY)
    result_df = window.apply(
        create_df(spark, SCHEMA, rows), total=window.exact_sum("value", DAY)
    )
    assert [total for _, total in collect_sorted(result_df, "time", "total")] == [
        1e300,
        1e300,
        0.3,
    ]
