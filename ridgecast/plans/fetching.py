"""Queries that plan a forecast run, fetch its point values, and audit the requests."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgecast.catalogue import Catalogue
from ridgecast.jobs.fetch import REPLAY_POLICY
from ridgecast.jobs.forecast import fetch_run, load_listings, load_stations, plan_run
from ridgecast.operators.forecast import listings, replies
from ridgecast.operators.forecast.requests import (
    build_point_query,
    prune_requests,
    find_remaining_requests,
    time_text,
)
from ridgecast.operators.forecast.stations import BOX_COLUMNS
from ridgecast.plans.defaults import RUN_DATE, STOPPED_RUN_DATE
from ridgecast.schemas import REQUEST_KEY
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.workspace import scratch_folder

log = logging.getLogger(__name__)


def station_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the CSV station list, adding each station's request bounding box."""
    return load_stations(
        spark,
        Dataset(spark, data_dir).export_station_list(),
        scratch_folder(spark, "stations"),
    )


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers in each map service listing with their parsed time extents."""
    capability_docs = Dataset(spark, data_dir)["capability_docs"]
    return listings.parse_layer_extents(
        load_listings(capability_docs, scratch_folder(spark, "listings"))
    )


def forecast_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a run could start from each listing, reporting missing layers and the expected run size."""
    data = Dataset(spark, data_dir)
    parsed_listings = load_listings(
        data["capability_docs"], scratch_folder(spark, "listings")
    )
    return listings.check_listings(
        parsed_listings, data.catalogue(), data.stations().filter("usable").count()
    )


def request_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a run's point requests and their query strings, one per station, layer and time step."""
    data = Dataset(spark, data_dir)
    return _build_request_plan(data, data.catalogue(), run_date).select(
        "station",
        "layer",
        "valid_time",
        time_text().alias("time_text"),
        *BOX_COLUMNS,
        build_point_query().alias("query"),
    )


def request_pruning(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return only the requests that can contribute to a run's report, each with its report day."""
    data = Dataset(spark, data_dir)
    catalogue = data.catalogue()
    required_requests = prune_requests(
        _build_request_plan(data, catalogue, run_date), catalogue
    )
    return required_requests.select("station", "layer", "valid_time", "day")


def fetch_samples(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fetch a run's point values with retries. A failed request invalidates the entire layer for that station."""
    data = Dataset(spark, data_dir)
    catalogue = data.catalogue()
    requests = _build_request_plan(data, catalogue, run_date)
    service = data.map_service(run_date, catalogue.names)
    attempts = fetch_run(
        requests, service, scratch_folder(spark, "fetch"), REPLAY_POLICY
    )
    return replies.finalize_requests(attempts).drop("run_date")


def fetch_resume(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STOPPED_RUN_DATE,
    work_list: str | None = None,
) -> DataFrame:
    """Return the pending requests of an interrupted run.

    They are also written to a new Parquet directory, ``work_list``, in the format ``jobs.fetch.fetch`` expects.
    """
    data = Dataset(spark, data_dir)
    attempts = data["point_responses"].filter(col("run_date") == run_date)
    pending_requests = find_remaining_requests(
        _build_request_plan(data, data.catalogue(), run_date),
        attempts,
        REPLAY_POLICY.attempts,
    )
    work_list = work_list or scratch_folder(spark, "work-list")
    pending_requests.write.parquet(work_list)
    log.info("the work list of run %s is in %s", run_date, work_list)
    saved_requests = spark.read.schema(pending_requests.schema).parquet(work_list)
    return saved_requests.select(
        "station", "layer", "valid_time", "attempts_left", "series_started"
    )


def _build_request_plan(
    data: Dataset, catalogue: Catalogue, run_date: date
) -> DataFrame:
    plan_dir = scratch_folder(data.spark, "plan")
    return plan_run(
        run_date, data.stations(), catalogue, data["capability_docs"], plan_dir
    )


def extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric value from each raw point response, or report why it is missing."""
    extracted = replies.extract_values(Dataset(spark, data_dir)["point_responses"])
    return extracted.select("response_id", *REQUEST_KEY, "outcome", "value")


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call and failure counts, time spent, and start and end times for each fetched series."""
    return replies.audit_fetches(Dataset(spark, data_dir)["point_responses"])


def fetch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate map service latency quantiles per run and layer, for tuning timeouts."""
    return replies.latency_quantiles(Dataset(spark, data_dir)["point_responses"])
