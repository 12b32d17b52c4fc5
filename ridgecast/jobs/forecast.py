"""Forecast job: query a map service for a list of stations and write one CSV report per station."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ridgecast.catalogue import Catalogue
from ridgecast.jobs.fetch import RetryPolicy, fetch, get_pending_requests
from ridgecast.operators.forecast import layout
from ridgecast.operators.forecast.daily import (
    DailyRules,
    daily_forecast,
    compute_daily_values,
)
from ridgecast.operators.forecast.listings import (
    check_listings,
    parse_listings,
    resolve_time_axes,
)
from ridgecast.operators.forecast.replies import audit_fetches, finalize_requests
from ridgecast.operators.forecast.requests import (
    plan_requests,
    plan_series,
    prune_requests,
)
from ridgecast.operators.forecast.stations import (
    validate_stations,
    with_rejection_reason,
)
from ridgecast.schemas import REQUEST_KEY
from ridgecast.sources.lists import read_station_list
from ridgecast.sources.map_service import MapService, InvalidCapabilitiesError
from ridgecast.sources.reports import write_reports
from ridgecast.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_LAYOUTS = {"measures": layout.by_measure, "days": layout.by_day}


@dataclass(frozen=True)
class ReportStyle:
    """Layout and content options for a station report.

    ``rows`` is 'measures' or 'days', and ``labels`` is 'description' or 'layer'. If given, ``layer_rules``
    overrides the catalogue's layers and rules; only those layers are fetched and reported.
    """

    rows: str = "measures"
    labels: str = "description"
    layer_rules: Mapping[str, str] | None = None
    daily: DailyRules = DailyRules()

    def __post_init__(self) -> None:
        if self.rows not in _LAYOUTS or self.labels not in ("description", "layer"):
            raise ValueError(
                f"there is no report with rows={self.rows!r} and labels={self.labels!r}"
            )

    def reported(self, catalogue: Catalogue) -> Catalogue:
        return (
            catalogue
            if self.layer_rules is None
            else catalogue.with_rules(self.layer_rules)
        )


def run_forecast(
    spark: SparkSession,
    run_date: date,
    station_list: str,
    catalogue: Catalogue,
    service: MapService,
    output_folder: str,
    style: ReportStyle = ReportStyle(),
    policy: RetryPolicy = RetryPolicy(),
    *,
    run_name: str | None = None,
    prune: bool = False,
    unreadable: float | None = None,
    preflight: bool = True,
) -> str:
    """Fetch a forecast run, overwrite each valid station's report and return the reports directory.

    Station lines, time axes, responses and the audit are stored in ``runs/<run_name>`` (default: the run date).
    Rerunning with the same name sends only pending requests. ``prune`` skips requests that cannot contribute to
    the report, so their failure no longer empties a layer. If given, ``unreadable`` is the fallback value for
    responses without a number.

    If no attempt returns a valid layer listing, ``InvalidCapabilitiesError`` is raised before any point request is
    sent or any report is modified. Disable this ``preflight`` check only when replaying recorded responses.
    """
    log.info("forecast run %s started", run_date)
    run_dir = f"{output_folder}/runs/{run_name or run_date}"
    report_catalogue = style.reported(catalogue)
    stations = load_stations(spark, station_list, run_dir)
    fetch_catalogue = catalogue.only(report_catalogue.names)
    if preflight:
        listings = fetch_usable_listings(
            spark, run_date, service, fetch_catalogue, run_dir, policy
        )
    else:
        listings = service.listings(spark, run_date)
    requests = plan_run(run_date, stations, fetch_catalogue, listings, run_dir)
    if prune:
        requests = prune_requests(requests, report_catalogue, style.daily)
    responses = fetch_run(requests, service, run_dir, policy)
    StoredTable(spark, f"{run_dir}/fetch_audit").overwrite(audit_fetches(responses))

    # Add a placeholder row with no layer so each valid station gets a report even if nothing was fetched for it.
    placeholders = stations.filter("usable").select(
        lit(run_date).alias("run_date"), "station"
    )
    samples = finalize_requests(
        responses.unionByName(placeholders, allowMissingColumns=True), unreadable
    )
    reports_dir = f"{output_folder}/reports"
    publish_reports(
        compute_daily_values(samples, report_catalogue, stations, style.daily),
        report_catalogue,
        reports_dir,
        style,
    )
    log.info("forecast run %s finished; reports are in %s", run_date, reports_dir)
    return reports_dir


def load_stations(spark: SparkSession, station_list: str, run_dir: str) -> DataFrame:
    """Read and validate the CSV station list, recording rejection reasons in ``<run_dir>/station_lines``."""
    table = StoredTable(spark, f"{run_dir}/station_lines")
    lines = table.overwrite(
        with_rejection_reason(read_station_list(spark, station_list))
    )
    _log_problems(
        lines.filter(col("reason").isNotNull()), "station lines give no forecast", table
    )
    return validate_stations(lines)


def load_listings(documents: DataFrame, run_dir: str) -> DataFrame:
    """Parse layer listings and write them, along with any parse errors, to ``<run_dir>/listings``."""
    table = StoredTable(documents.sparkSession, f"{run_dir}/listings")
    listings = table.overwrite(parse_listings(documents))
    _log_problems(
        listings.filter(col("problem").isNotNull()).drop("layers"),
        "listings cannot be read",
        table,
    )
    return listings


def fetch_usable_listings(
    spark: SparkSession,
    run_date: date,
    service: MapService,
    catalogue: Catalogue,
    run_dir: str,
    policy: RetryPolicy,
) -> DataFrame:
    """Fetch the layer listing, retrying according to ``policy`` until it passes validation."""

    def fetch_and_validate() -> DataFrame:
        documents = service.listings(spark, run_date)
        latest_check = (
            check_listings(load_listings(documents, run_dir), catalogue, 0)
            .orderBy(desc("doc_id"))
            .first()
        )
        if (status := latest_check.verdict if latest_check else "no_reply") != "go":
            raise InvalidCapabilitiesError(
                f"{status}, so the layer listing is unusable; see {run_dir}/listings"
            )
        return documents

    for _ in range(policy.attempts - 1):
        try:
            return fetch_and_validate()
        except InvalidCapabilitiesError as error:
            log.warning("%s; asking again in %g s", error, policy.pause_seconds)
            time.sleep(policy.pause_seconds)
    return fetch_and_validate()


def _log_problems(
    invalid_rows: DataFrame, description: str, table: StoredTable
) -> None:
    if example := invalid_rows.first():
        log.warning(
            "some %s, such as %s; see %s",
            description,
            example.asDict(recursive=True),
            table.path,
        )


def plan_run(
    run_date: date,
    stations: DataFrame,
    catalogue: Catalogue,
    documents: DataFrame,
    run_dir: str,
) -> DataFrame:
    """Build the requests for a run. Catalogue layers that cannot be planned are logged and recorded in ``time_axes``.

    Each layer is pinned to its first valid time axis, because a live service's listing changes during the
    day and a resumed run must request the same timestamps.
    """
    table = StoredTable(stations.sparkSession, f"{run_dir}/time_axes")
    resolved_axes = resolve_time_axes(parse_listings(documents), catalogue, [run_date])
    if table.version:
        pinned_axes = table.read().filter(col("reason").isNull())
        resolved_axes = pinned_axes.unionByName(
            resolved_axes.join(pinned_axes, "layer", "left_anti")
        )
    axes = table.overwrite(resolved_axes)
    for axis in axes.filter(col("reason").isNotNull()).take(len(catalogue.layers)):
        log.warning(
            "layer %s is left out of run %s: %s", axis.layer, run_date, axis.reason
        )
    return plan_requests(plan_series(stations, axes, catalogue, [run_date]))


def fetch_run(
    requests: DataFrame,
    service: MapService,
    run_dir: str,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send the requests still pending in ``run_dir`` and return all stored attempts for ``requests``."""
    responses = StoredTable(requests.sparkSession, f"{run_dir}/replies")
    is_resumed = responses.version > 0
    fetch(get_pending_requests(requests, responses, policy), service, responses, policy)
    # Stations or layers may have been removed from the input lists since the run started.
    return (
        responses.read().join(requests, REQUEST_KEY, "left_semi")
        if is_resumed
        else responses.read()
    )


def publish_reports(
    daily_values: DataFrame, catalogue: Catalogue, reports_dir: str, style: ReportStyle
) -> None:
    """Format one run's daily values and overwrite the reports for its stations."""
    write_reports(
        _LAYOUTS[style.rows](daily_values, catalogue, style.labels, style.daily),
        reports_dir,
    )


def refresh_reports(
    samples: DataFrame,
    run_date: date,
    catalogue: Catalogue,
    stations: DataFrame,
    reports_dir: str,
    style: ReportStyle = ReportStyle(),
) -> None:
    """Overwrite the report of every station with a stored sample in the run. This operation is idempotent."""
    report_catalogue = style.reported(catalogue)
    daily_values = daily_forecast(
        samples.filter(col("run_date") == run_date),
        report_catalogue,
        stations,
        style.daily,
    )
    publish_reports(daily_values, report_catalogue, reports_dir, style)
