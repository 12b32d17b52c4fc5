"""Live and recorded clients for the Web Map Service (WMS) that serves the weather models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from ridgecast.functions.times import epoch_micros
from ridgecast.operators.forecast.replies import is_successful
from ridgecast.operators.forecast.requests import build_point_query
from ridgecast.operators.keyed import top_n_per_key
from ridgecast.schemas import REQUEST_KEY
from ridgecast.sources.http import OUTCOME_COLUMNS, HttpClient
from ridgecast.sources.workspace import materialise

CAPABILITIES_QUERY = "SERVICE=WMS&VERSION=1.3.0&REQUEST=GetCapabilities"


class InvalidCapabilitiesError(ConnectionError):
    """The capabilities response cannot be used to plan a run. Continuing would overwrite all reports with empty ones."""


class MapService(Protocol):
    """Map service interface for forecast runs. The caller handles retries and persists responses."""

    def listings(self, spark: SparkSession, run_date: date) -> DataFrame:
        """Return the capabilities documents for a run: ``doc_id``, ``run_date`` and ``body``."""

    def send(self, requests_df: DataFrame, batch_filter: Column) -> DataFrame:
        """Send each request as attempt number ``attempt`` and add the outcome columns.

        ``batch_filter`` is a predicate on the request key and attempt that every row of ``requests_df`` satisfies.
        """


@dataclass(frozen=True)
class LiveMapService:
    """Client for a WMS 1.3.0 endpoint, which always serves its current model run."""

    url: str
    client: HttpClient = HttpClient()

    def listings(self, spark: SparkSession, run_date: date) -> DataFrame:
        response_df = materialise(
            self.client.get(spark.range(1), self._address(lit(CAPABILITIES_QUERY))),
            "listing",
        )
        if (
            failure := response_df.filter(~is_successful())
            .select("status", "error")
            .first()
        ):
            raise InvalidCapabilitiesError(
                f"no_reply, so there is no layer listing: {failure.error or failure.status}"
            )
        return response_df.select(
            epoch_micros(col("sent_at")).alias("doc_id"),
            lit(run_date).alias("run_date"),
            col("body").cast("string"),
        )

    def send(self, requests_df: DataFrame, batch_filter: Column) -> DataFrame:
        return self.client.get(requests_df, self._address(build_point_query()))

    def _address(self, query: Column) -> Column:
        return concat(lit(self.url + ("&" if "?" in self.url else "?")), query)


class RecordedMapService:
    """Replays a request's nth recorded response, if any, for its nth attempt, up to ``attempts``."""

    def __init__(
        self, documents_df: DataFrame, responses_df: DataFrame, attempts: int = 3
    ):
        ranked_df = top_n_per_key(
            responses_df, REQUEST_KEY, ["response_id"], attempts
        ).withColumnRenamed("place", "attempt")
        self._documents = documents_df
        self._outcomes = materialise(
            ranked_df.select(*REQUEST_KEY, "attempt", *OUTCOME_COLUMNS), "recording"
        )

    def listings(self, spark: SparkSession, run_date: date) -> DataFrame:
        return self._documents.filter(col("run_date") == run_date)

    def send(self, requests_df: DataFrame, batch_filter: Column) -> DataFrame:
        error = when(col("sent_at").isNull(), "no recorded reply").otherwise(
            col("error")
        )
        # Avoid a broadcast join: the recorded responses are far larger in memory than on disk.
        joined_df = requests_df.join(
            self._outcomes.filter(batch_filter).hint("merge"),
            [*REQUEST_KEY, "attempt"],
            "left",
        )
        return joined_df.withColumn("error", error)
