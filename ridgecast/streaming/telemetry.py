"""Streaming jobs for telemetry responses and records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from ridgecast.functions.numbers import is_finite
from ridgecast.functions.times import MINUTE, format_duration
from ridgecast.operators.keyed import top_n_per_key
from ridgecast.operators.telemetry import (
    DEFAULT_LOOKBACK,
    merge_sessions,
    filter_listed_loggers,
    parse_responses,
    get_rejected_pulls,
    reply_records,
    aggregate_reporting_slots,
    repartition_responses,
)
from ridgecast.schemas import RECORD_KEY
from ridgecast.session import allow_duplicate_json_keys
from ridgecast.sources.stored_table import partition_by_day, partition_by_hour
from ridgecast.sources.workspace import cached
from ridgecast.streaming.base import StreamingJob, with_batch_id

WINDOW_SLIDE = 30 * MINUTE

_SENSOR_KEY = ["station_id", "sensor"]
_WINDOW_KEY = [*_SENSOR_KEY, "window_start", "window_end"]
_COUNTED_SCHEMA = "station_id string, sensor string, record_time timestamp_ntz, value double, batch_id bigint"


class SensorWindowStream(StreamingJob):
    """Maintains the count, min, max and mean of each listed logger's sensors over sliding windows.

    Resent readings are deduplicated; a revised value counts as a separate reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        loggers: DataFrame,
        length: timedelta = DEFAULT_LOOKBACK,
        slide: timedelta = WINDOW_SLIDE,
    ):
        super().__init__(spark, folder)
        self._loggers = loggers
        self._window = window(
            "record_time", format_duration(length), format_duration(slide)
        )
        self._counted = self._table(
            "counted", partition_by_hour("record_time"), schema=_COUNTED_SCHEMA
        )
        self._windows = self._table(
            "windows", partition_by_day("window_start"), resolve=_merge_window_stats
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_records = (
            batch_df.select(*RECORD_KEY, "value")
            .dropna()
            .filter(is_finite(col("value")))
        )
        readings = filter_listed_loggers(
            valid_records.distinct(), self._loggers, "record_time"
        ).select(valid_records.columns)
        # Read only earlier batches so a batch replayed after a restart is not deduplicated against its own rows.
        previous_readings = self._counted.read(
            self._counted.parts_of(valid_records)
        ).filter(col("batch_id") < batch_id)
        unseen_readings = readings.join(
            previous_readings, valid_records.columns, "left_anti"
        )
        new_readings = self._counted.append(
            with_batch_id(unseen_readings, batch_id), batch_id=batch_id
        ).rows
        reading_stats = new_readings.withColumn("window", self._window).select(
            *_SENSOR_KEY,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            lit(1).alias("readings"),
            *(
                col("value").alias(name)
                for name in ("value_min", "value_max", "value_sum")
            ),
        )
        self._windows.append(_merge_window_stats(reading_stats), batch_id=batch_id)

    def read(self) -> DataFrame:
        return (
            self._windows.read()
            .withColumn("value_mean", col("value_sum") / col("readings"))
            .drop("value_sum")
        )


def _merge_window_stats(shares: DataFrame) -> DataFrame:
    return shares.groupBy(_WINDOW_KEY).agg(
        F.sum("readings").alias("readings"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
        F.sum("value_sum").alias("value_sum"),
    )


class LatestValueStream(StreamingJob):
    """Parses incoming responses and keeps each sensor's latest two records. Rejected pulls go to a separate table."""

    def __init__(self, spark: SparkSession, folder: str, loggers: DataFrame):
        super().__init__(spark, folder)
        self._loggers = loggers
        self._latest = self._table("latest", resolve=_keep_latest_two_records)
        self.rejected = self._table("rejected", partition_by_day("end_time"))
        allow_duplicate_json_keys(spark)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = repartition_responses(
            filter_listed_loggers(batch_df, self._loggers, "request_id")
        )
        with cached(parse_responses(responses)) as parsed_df:
            self.rejected.append(get_rejected_pulls(parsed_df), batch_id=batch_id)
            self._latest.append(
                _keep_latest_two_records(reply_records(parsed_df).dropna()),
                batch_id=batch_id,
            )

    def read(self) -> DataFrame:
        has_previous = count("*") > 1
        return (
            self._latest.read()
            .groupBy(_SENSOR_KEY)
            .agg(
                F.max("record_time").alias("record_time"),
                max_by("value", "record_time").alias("value"),
                when(has_previous, F.min("record_time")).alias("previous_time"),
                when(has_previous, min_by("value", "record_time")).alias(
                    "previous_value"
                ),
            )
        )


def _keep_latest_two_records(records: DataFrame) -> DataFrame:
    latest_version = F.max(struct("request_id", "position", "value")).alias("newest")
    deduplicated_df = (
        records.groupBy(RECORD_KEY).agg(latest_version).select(*RECORD_KEY, "newest.*")
    )
    return top_n_per_key(deduplicated_df, _SENSOR_KEY, [desc("record_time")], 2).drop(
        "place"
    )


class ReportingSessionStream(StreamingJob):
    """Tracks each logger's sessions of continuous reporting. A late record can merge two sessions into one."""

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = 20 * MINUTE
    ):
        super().__init__(spark, folder)
        self._max_silence = max_gap
        self._spells = self._table(
            "spells", partition_by_day("start_time"), resolve=self._join
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._spells.append(
            self._join(aggregate_reporting_slots(batch_df, self._max_silence)),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return self._spells.read()

    def _join(self, sessions: DataFrame) -> DataFrame:
        return merge_sessions(sessions, self._max_silence)
