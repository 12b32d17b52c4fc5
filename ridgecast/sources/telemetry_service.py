"""Live and recorded clients for the REST service that serves telemetry logger records."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8

from ridgecast.functions.times import epoch_micros
from ridgecast.operators.telemetry import filter_listed_loggers, build_pull_path
from ridgecast.sources.http import HttpClient

TOKEN_ENV_VAR = "RIDGECAST_TELEMETRY_TOKEN"
PULL_KEY = ["station_id", "start_time", "end_time"]


class TelemetryService(Protocol):
    """Service interface for the telemetry job."""

    def pull(self, requests_df: DataFrame) -> DataFrame:
        """Fetch responses, returning the request columns plus ``request_id``, ``status`` and ``body``."""


@dataclass(frozen=True)
class LiveTelemetryService:
    """Sends one authenticated request per row. ``request_id`` is the send timestamp, which increases per logger."""

    url: str
    client: HttpClient = HttpClient(token_variable=TOKEN_ENV_VAR)

    def pull(self, requests_df: DataFrame) -> DataFrame:
        return self.client.get(
            requests_df, concat(lit(self.url.rstrip("/") + "/"), build_pull_path())
        ).select(
            epoch_micros(col("sent_at")).alias("request_id"),
            "agency_id",
            *PULL_KEY,
            "status",
            make_valid_utf8(col("body").cast("string")).alias("body"),
        )


@dataclass(frozen=True)
class RecordedTelemetryService:
    """Replays all recorded responses that match a request's logger and time range."""

    responses: DataFrame

    def pull(self, requests_df: DataFrame) -> DataFrame:
        return self.responses.join(requests_df, PULL_KEY, "left_semi")

    def recorded_pulls(self, loggers_df: DataFrame) -> DataFrame:
        """Return the distinct recorded requests for the listed loggers, for use in a full replay."""
        return filter_listed_loggers(
            self.responses.select(PULL_KEY).distinct(), loggers_df, "end_time"
        )
