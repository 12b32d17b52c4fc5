"""Queries that run a streaming job over a replay of the recorded tables and return its final stored result."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators.observations.conditions import SUMMARY_READINGS
from ridgecast.operators.telemetry import DEFAULT_LOOKBACK
from ridgecast.plans.defaults import TEMPERATURE
from ridgecast.schemas import OBSERVATION_KEY
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.replay import TableFeed, UploadFeed, replay
from ridgecast.sources.workspace import scratch_folder
from ridgecast.streaming.base import StreamingJob
from ridgecast.streaming.forecast import (
    DailyForecastStream,
    FetchHealthStream,
    ForecastErrorAlertStream,
    SeriesCompletionStream,
)
from ridgecast.streaming.observations import ArchiveStream, ConditionsStream
from ridgecast.streaming.telemetry import (
    WINDOW_SLIDE,
    LatestValueStream,
    ReportingSessionStream,
    SensorWindowStream,
)


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload folder into a deduplicated observation archive."""
    feed = UploadFeed(Dataset(spark, data_dir)["observation_files"])
    job = ArchiveStream(spark, scratch_folder(spark, "archive"))
    replay([feed], lambda: job.catch_up(feed.folder.watch()))
    return job.read()


def stream_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each named station's latest conditions from a stream of observations."""
    data = Dataset(spark, data_dir)
    job = ConditionsStream(
        spark, scratch_folder(spark, "conditions"), data["station_meta"]
    )
    return _replay_stream(
        job,
        data["observations"].select("ingest_seq", *OBSERVATION_KEY, *SUMMARY_READINGS),
        "ingest_seq",
    )


def stream_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily forecast for each station's latest run from a stream of point values."""
    data = Dataset(spark, data_dir)
    job = DailyForecastStream(
        spark,
        scratch_folder(spark, "daily-forecast"),
        data.catalogue(),
        data.stations(),
    )
    return _replay_stream(job, data["forecast_samples"], "sample_id")


def stream_series_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series in a running fetch as open, complete or failed, to avoid publishing partial series."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "series-completion")
    job = SeriesCompletionStream(
        spark,
        output_dir,
        data.catalogue(),
        data.stations(),
        lambda: data["capability_docs"],
    )
    return _replay_stream(job, data["point_responses"], "response_id")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map service's failure rate and latency per layer in ten-minute windows."""
    job = FetchHealthStream(spark, scratch_folder(spark, "fetch-health"))
    return _replay_stream(
        job, Dataset(spark, data_dir)["point_responses"].drop("body"), "response_id"
    )


def stream_forecast_busts(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Emit alerts when streamed forecast and observed temperatures differ by more than ``threshold``."""
    data = Dataset(spark, data_dir)
    job = ForecastErrorAlertStream(
        spark,
        scratch_folder(spark, "busts"),
        data["station_meta"],
        TEMPERATURE,
        threshold,
    )
    sample_feed = TableFeed(data["forecast_samples"], "sample_id")
    observation_feed = TableFeed(
        data["observations"].select("ingest_seq", *OBSERVATION_KEY, "temp"),
        "ingest_seq",
    )
    replay(
        [sample_feed, observation_feed],
        lambda: job.catch_up(
            job.combine(sample_feed.stream(), observation_feed.stream())
        ),
    )
    return job.read()


def stream_look_back(
    spark: SparkSession,
    data_dir: str,
    length: timedelta = DEFAULT_LOOKBACK,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """Maintain sliding-window statistics for each listed logger's sensors from a telemetry stream."""
    data = Dataset(spark, data_dir)
    job = SensorWindowStream(
        spark,
        scratch_folder(spark, "windows"),
        data["telemetry_stations"],
        length,
        slide,
    )
    return _replay_stream(job, data["telemetry_records"], "record_id")


def stream_telemetry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest and previous values, parsing responses as they arrive."""
    data = Dataset(spark, data_dir)
    job = LatestValueStream(
        spark, scratch_folder(spark, "latest-values"), data["telemetry_stations"]
    )
    return _replay_stream(job, data["telemetry_responses"], "request_id")


def stream_telemetry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each logger's records into continuous reporting sessions. Gaps between sessions indicate outages."""
    job = ReportingSessionStream(spark, scratch_folder(spark, "spells"))
    return _replay_stream(
        job, Dataset(spark, data_dir)["telemetry_records"], "record_id"
    )


def _replay_stream(job: StreamingJob, rows: DataFrame, order_col: str) -> DataFrame:
    feed = TableFeed(rows, order_col)
    replay([feed], lambda: job.catch_up(feed.stream()))
    return job.read()
