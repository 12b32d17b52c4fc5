"""Streaming jobs for point responses and forecast samples."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, to_date, when

from ridgecast.catalogue import Catalogue
from ridgecast.functions.times import MINUTE, floor_time
from ridgecast.operators.forecast.daily import (
    DailyRules,
    compute_daily_values,
    get_reportable_samples,
)
from ridgecast.operators.forecast.listings import parse_listings, resolve_time_axes
from ridgecast.operators.forecast.replies import is_http_ok, is_successful
from ridgecast.operators.forecast.requests import filter_to_time_axis
from ridgecast.operators.forecast.samples import (
    STEP_KEY,
    current_samples,
    deduplicate_samples,
    collect_run_dates,
)
from ridgecast.operators.keyed import lookup, top_n_per_key
from ridgecast.operators.observations.cleaning import (
    deduplicate_observations,
    get_registered_observations,
)
from ridgecast.operators.verification import VERIFICATION_KEY, get_observed_values
from ridgecast.schemas import OBSERVATION_KEY, REQUEST_KEY, SERIES_KEY
from ridgecast.sources.stored_table import partition_by_day
from ridgecast.sources.workspace import materialise
from ridgecast.streaming.base import (
    StreamingJob,
    newest_entries,
    build_station_filter,
    with_batch_id,
)


class DailyForecastStream(StreamingJob):
    """Maintains each station's daily forecast from its latest run. A newer run fully replaces the previous one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: Catalogue,
        stations: DataFrame,
        rules: DailyRules = DailyRules(),
    ):
        super().__init__(spark, folder)
        self._catalogue = catalogue
        self._stations = stations
        self._rules = rules
        self._samples = self._table(
            "samples", partition_by_day("run_date"), order="station"
        )
        self._forecast = self._table(
            "forecast", resolve=lambda df: newest_entries(df, ["station"], "run_date")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_runs = materialise(
            batch_df.groupBy("station").agg(F.max("run_date").alias("run_date")),
            "newest-runs",
        )

        def filter_to_latest_runs(samples: DataFrame) -> DataFrame:
            return lookup(
                samples, latest_runs, latest_runs.columns, spread_by="sample_id"
            )

        reportable_samples = get_reportable_samples(
            filter_to_latest_runs(batch_df), self._catalogue, self._rules
        )
        appended = self._samples.append(reportable_samples, batch_id=batch_id)
        samples = deduplicate_samples(
            filter_to_latest_runs(
                self._samples.read(appended.parts).filter(
                    build_station_filter(latest_runs)
                )
            )
        )
        daily_values = compute_daily_values(
            samples, self._catalogue, self._stations, self._rules
        )
        self._forecast.append(with_batch_id(daily_values, batch_id), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._forecast.read().select(
            "station", "layer", "stat", "day", "run_date", "value_num", "value_text"
        )


class SeriesCompletionStream(StreamingJob):
    """Tracks whether each station and layer of an in-progress fetch is open, complete or failed.

    ``read_documents`` is called for every batch, so listings for new runs are picked up without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: Catalogue,
        stations: DataFrame,
        read_documents: Callable[[], DataFrame],
        attempts: int = 3,
    ):
        super().__init__(spark, folder)
        self._catalogue = catalogue
        self._usable = stations.filter("usable").select("station")
        self._read_documents = read_documents
        self._max_attempts = attempts
        self._attempts = self._table(
            "attempts", partition_by_day("run_date"), order="station"
        )
        self._series = self._table(
            "series",
            partition_by_day("run_date"),
            resolve=partial(newest_entries, key=SERIES_KEY),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_axes = resolve_time_axes(
            parse_listings(self._read_documents()),
            self._catalogue,
            collect_run_dates(batch_df),
        )
        outcomes = self._counted(
            batch_df.select(*REQUEST_KEY, "response_id", is_successful().alias("ok"))
        )
        planned_attempts = filter_to_time_axis(
            lookup(outcomes, self._usable, ["station"], spread_by="response_id"),
            time_axes,
        )
        appended = self._attempts.append(
            planned_attempts.drop("step"), batch_id=batch_id
        )
        affected_keys = appended.rows.select(SERIES_KEY).distinct()
        attempts = (
            self._attempts.read(appended.parts)
            .filter(build_station_filter(affected_keys))
            .join(affected_keys, SERIES_KEY, "left_semi")
        )
        self._series.append(
            with_batch_id(self._progress(self._counted(attempts)), batch_id),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return self._series.read().drop("batch_id")

    def _counted(self, attempts: DataFrame) -> DataFrame:
        return top_n_per_key(
            attempts, REQUEST_KEY, ["response_id"], self._max_attempts
        ).drop("place")

    def _progress(self, attempts: DataFrame) -> DataFrame:
        requests = attempts.groupBy(*REQUEST_KEY, "steps").agg(
            bool_or("ok").alias("ok"), (count("*") == self._max_attempts).alias("spent")
        )
        series = requests.groupBy(*SERIES_KEY, "steps").agg(
            count_if("ok").alias("done"),
            count_if(col("spent") & ~col("ok")).alias("failed"),
        )
        pending_count = col("steps") - col("done") - col("failed")
        state = (
            when(col("failed") > 0, "failed")
            .when(pending_count == 0, "complete")
            .otherwise("open")
        )
        return series.select(
            *SERIES_KEY,
            "done",
            "failed",
            pending_count.alias("waiting"),
            state.alias("state"),
        )


class FetchHealthStream(StreamingJob):
    """Monitors the map service's failure rate and latency per layer over tumbling windows.

    Each batch appends its own partial aggregates without reading earlier ones, so the job accumulates no state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = 10 * MINUTE
    ):
        super().__init__(spark, folder)
        self._window = window
        self._health = self._table(
            "health", partition_by_day("window_start"), resolve=_merge_call_stats
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        call_stats = batch_df.select(
            "layer",
            floor_time(col("sent_at"), self._window).alias("window_start"),
            lit(1).alias("attempts"),
            (~is_http_ok()).cast("int").alias("failed"),
            col("status").eqNullSafe(429).cast("int").alias("throttled"),
            "seconds",
            col("seconds").alias("max_seconds"),
        )
        self._health.append(_merge_call_stats(call_stats), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._health.read().select(
            "layer",
            "window_start",
            "attempts",
            "failed",
            "throttled",
            (col("failed") / col("attempts")).alias("failure_rate"),
            (col("seconds") / col("attempts")).alias("mean_seconds"),
            "max_seconds",
        )


def _merge_call_stats(shares: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("attempts", "failed", "throttled", "seconds")
    )
    return shares.groupBy("layer", "window_start").agg(
        *sum_exprs, F.max("max_seconds").alias("max_seconds")
    )


class ForecastErrorAlertStream(StreamingJob):
    """Raises an alert when a temperature forecast's absolute error exceeds ``threshold`` degrees.

    A forecast or observation may arrive weeks before the other and be revised later, and a stream-stream join cannot
    retract results. Both inputs are therefore stored, and alerts are recomputed for each affected station and time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame,
        layer: str,
        threshold: float = 5.0,
    ):
        super().__init__(spark, folder)
        self._register = register
        self._layer = layer
        self._threshold = threshold
        self._evidence = self._table(
            "evidence", partition_by_day("valid_time"), order="station"
        )
        self._alerts = self._table(
            "alerts",
            partition_by_day("valid_time"),
            resolve=partial(newest_entries, key=VERIFICATION_KEY),
        )

    def combine(self, samples: DataFrame, observations: DataFrame) -> DataFrame:
        """Union the sample and observation streams into the single input that ``start`` expects."""
        forecasts = samples.filter(
            (col("layer") == self._layer) & (to_date("valid_time") >= col("run_date"))
        )
        observed_temps = observations.select("ingest_seq", *OBSERVATION_KEY, "temp")
        return forecasts.unionByName(observed_temps, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_forecast = col("sample_id").isNotNull()
        forecasts = deduplicate_samples(
            batch_df.filter(is_forecast).select("sample_id", *REQUEST_KEY, "value")
        )
        observations = deduplicate_observations(
            get_registered_observations(
                batch_df.filter(~is_forecast), self._register, "temp"
            )
        )
        keyed_observations = observations.withColumns(
            {"station": col("name"), "valid_time": col("obs_time")}
        )
        appended = self._evidence.append(
            forecasts.unionByName(keyed_observations, allowMissingColumns=True),
            batch_id=batch_id,
        )

        affected_keys = appended.rows.select(VERIFICATION_KEY).distinct()
        station_filter = build_station_filter(affected_keys)
        stored_inputs = (
            self._evidence.read(appended.parts)
            .filter(station_filter)
            .join(affected_keys, VERIFICATION_KEY, "left_semi")
        )
        pairs = current_samples(
            stored_inputs.filter(is_forecast).select(forecasts.columns)
        ).join(
            get_observed_values(
                stored_inputs.filter(~is_forecast).select(observations.columns), "temp"
            ),
            VERIFICATION_KEY,
        )
        error = F.round(col("value") - col("observed"), 6)
        errors = pairs.select(
            *STEP_KEY, col("value").alias("forecast"), "observed", error.alias("error")
        )
        alerts = errors.filter(F.abs("error") > self._threshold)
        if self._alerts.version:
            # A row with a null error is a tombstone that retracts earlier alerts for its station and time.
            previous_alerts = (
                self._alerts.read(appended.parts)
                .filter(station_filter)
                .dropna(subset=["error"])
            )
            alerts = alerts.unionByName(
                affected_keys.join(previous_alerts, VERIFICATION_KEY, "left_semi"),
                allowMissingColumns=True,
            )
        self._alerts.append(with_batch_id(alerts, batch_id), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read().dropna(subset=["error"]).drop("batch_id")
