"""Run the weather jobs from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ridgecast.jobs.fetch import RetryPolicy
from ridgecast.jobs.forecast import ReportStyle, run_forecast
from ridgecast.jobs.observations import ObservationArchive, run_observations
from ridgecast.jobs.telemetry import (
    TelemetryReadings,
    run_full_telemetry,
    run_telemetry,
)
from ridgecast.operators.forecast.daily import DailyRules
from ridgecast.operators.observations.cleaning import DEFAULT_LIMITS, Limit
from ridgecast.operators.observations.parsing import audit_files, split_records
from ridgecast.plans.index import QUERIES
from ridgecast.presets import GLOBAL_MODELS
from ridgecast.session import create_session_builder
from ridgecast.sources.http import HttpClient
from ridgecast.sources.lists import read_catalogue, read_loggers, read_register
from ridgecast.sources.map_service import LiveMapService
from ridgecast.sources.telemetry_service import TOKEN_ENV_VAR, LiveTelemetryService
from ridgecast.sources.uploads import UploadFolder
from ridgecast.sources.workspace import short_lived_copies
from ridgecast.streaming.observations import ArchiveStream

# Rule overrides applied by --plain.
_SIMPLE_RULES = {
    "snow_depth": "total",
    "wind_direction": "raw_mode",
    "wind_class": "raw_mode",
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridgecast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    with short_lived_copies(spark):
        arguments.run(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridgecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_forecast_options(add_command("forecast", _forecast))

    observations = add_command("observations", _run_observations_command)
    observations.add_argument(
        "--uploads", required=True, help="folder of station CSV files"
    )
    observations.add_argument("--archive", required=True, help="folder of the archive")
    observations.add_argument(
        "--register",
        required=True,
        help="CSV file of station numbers, names and sensor flags",
    )
    observations.add_argument(
        "--lowest-temperature",
        type=float,
        default=DEFAULT_LIMITS["temp"].low,
        help="in °C",
    )
    observations.add_argument(
        "--output",
        help="new folder for the summary and wind points; else they are shown",
    )
    observations.add_argument(
        "--export", help="new folder for a copy of the archive as CSV"
    )

    watch = add_command("watch-uploads", _run_watch_uploads_command)
    watch.add_argument("--uploads", required=True, help="folder of station CSV files")
    watch.add_argument("--archive", required=True, help="folder of the archive")
    watch.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there have been read",
    )

    audit = add_command("audit-uploads", _run_audit_uploads_command)
    audit.add_argument("--uploads", required=True, help="folder of station CSV files")
    audit.add_argument("--output", help="new folder for the result; else it is shown")

    telemetry = add_command("telemetry", _run_telemetry_command)
    _add_service_options(telemetry)
    telemetry.add_argument(
        "--loggers", required=True, help="CSV file of station_id and agency_id"
    )
    telemetry.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="end of the period (default: now, in UTC)",
    )
    telemetry.add_argument(
        "--minutes", type=int, default=120, help="length of the period"
    )
    schema_group = telemetry.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--record-schema",
        help="write these members as columns, like 'at timestamp_ntz, t double'",
    )
    schema_group.add_argument(
        "--all-members",
        action="store_true",
        help="write every member that occurs as a column",
    )

    query = add_command("query", _run_query_command)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--data", required=True, help="folder of recorded tables")
    query.add_argument("--output", help="new folder for the result; else it is shown")
    return parser


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--service", required=True, help="address of the service")
    parser.add_argument(
        "--output",
        required=True,
        help="folder of the job's results, kept from run to run",
    )
    parser.add_argument(
        "--max-calls",
        type=int,
        default=HttpClient.max_calls,
        help="calls under way at once",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=HttpClient.timeout_seconds,
        help="seconds per call",
    )


def _add_forecast_options(parser: argparse.ArgumentParser) -> None:
    _add_service_options(parser)
    parser.add_argument(
        "--stations", required=True, help="CSV file of name, x, y, wind_in and wind_out"
    )
    parser.add_argument(
        "--catalogue", help="CSV file of layers (default: the built-in global models)"
    )
    parser.add_argument(
        "--layer", action="append", help="fetch only this layer; can be repeated"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="first day of the report (default: today, UTC)",
    )
    parser.add_argument(
        "--run-name",
        help="a new name fetches afresh, a used one resumes (default: the date)",
    )
    parser.add_argument(
        "--days", type=int, default=DailyRules.horizon_days, help="length of the report"
    )
    parser.add_argument(
        "--rows", choices=["measures", "days"], default=ReportStyle.rows
    )
    parser.add_argument(
        "--labels", choices=["description", "layer"], default=ReportStyle.labels
    )
    parser.add_argument(
        "--plain",
        action="store_true",
        help="report snow as a total, and wind without classes",
    )
    parser.add_argument(
        "--utc-offset",
        type=float,
        default=0,
        help="hours from UTC to the report's clock",
    )
    parser.add_argument(
        "--time-zone", help="name of the report's time zone, instead of an offset"
    )
    parser.add_argument(
        "--snapshot-hour",
        type=float,
        default=0,
        help="hour at which 24-hour layers are read",
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="attempts per request",
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=RetryPolicy.pause_seconds,
        help="seconds before a retry",
    )
    parser.add_argument(
        "--wave-size",
        type=int,
        default=RetryPolicy.wave_size,
        help="requests stored together",
    )
    parser.add_argument(
        "--max-waves",
        type=int,
        default=RetryPolicy.max_waves,
        help="most waves in a round of tries",
    )
    parser.add_argument(
        "--unreadable",
        type=float,
        help="value of a reply without a number (default: none)",
    )
    parser.add_argument(
        "--prune",
        action="store_true",
        help="skip the requests that cannot reach the report",
    )


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fetch a forecast run from a map service and write one report per station."""
    catalogue = (
        read_catalogue(spark, arguments.catalogue)
        if arguments.catalogue
        else GLOBAL_MODELS
    )
    if arguments.layer:
        catalogue = catalogue.only(arguments.layer)
    if arguments.plain:
        catalogue = catalogue.with_rules(
            {
                layer.name: _SIMPLE_RULES.get(layer.rule, layer.rule)
                for layer in catalogue.layers
            }
        )
    rules = DailyRules(
        horizon_days=arguments.days,
        snapshot_clock=timedelta(hours=arguments.snapshot_hour),
        utc_offset=timedelta(hours=arguments.utc_offset),
        time_zone=arguments.time_zone,
    )
    run_forecast(
        spark,
        run_date=arguments.run_date or _utc_now().date(),
        station_list=arguments.stations,
        catalogue=catalogue,
        service=LiveMapService(
            arguments.service, HttpClient(arguments.max_calls, arguments.timeout)
        ),
        output_folder=arguments.output,
        style=ReportStyle(arguments.rows, arguments.labels, daily=rules),
        policy=RetryPolicy(
            arguments.attempts,
            arguments.pause,
            arguments.wave_size,
            arguments.max_waves,
        ),
        run_name=arguments.run_name,
        prune=arguments.prune,
        unreadable=arguments.unreadable,
    )


def _run_observations_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    """Merge a folder of uploads into the archive and summarise the latest conditions."""
    temperature_limits = dict.fromkeys(
        ["temp_max", "temp", "temp_min"], Limit(low=arguments.lowest_temperature)
    )
    uploads = UploadFolder(spark, arguments.uploads)
    register = read_register(spark, arguments.register)
    report = run_observations(uploads, arguments.archive, register, temperature_limits)
    _write_or_show(report.summary, arguments.output and f"{arguments.output}/summary")
    _write_or_show(
        report.wind_points, arguments.output and f"{arguments.output}/wind_points"
    )
    if arguments.export:
        ObservationArchive(spark, arguments.archive).export_csv(arguments.export)


def _run_watch_uploads_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    """Archive uploads as they land in a folder."""
    job = ArchiveStream(spark, arguments.archive)
    uploads = UploadFolder(spark, arguments.uploads).watch()
    if arguments.once:
        job.catch_up(uploads)
    else:
        job.start(uploads, processingTime="1 minute").awaitTermination()


def _run_audit_uploads_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    """Check each file of an upload folder for header drift, ragged lines and unreadable numbers."""
    uploads = UploadFolder(spark, arguments.uploads)
    _write_or_show(
        audit_files(uploads.files(), split_records(uploads.lines())), arguments.output
    )


def _run_telemetry_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Pull the listed loggers' latest records and merge them into the table of readings."""
    client = HttpClient(arguments.max_calls, arguments.timeout, TOKEN_ENV_VAR)
    service = LiveTelemetryService(arguments.service, client)
    loggers = read_loggers(spark, arguments.loggers)
    end_time = arguments.end or _utc_now()
    if arguments.record_schema or arguments.all_members:
        run_full_telemetry(
            loggers,
            end_time,
            service,
            arguments.output,
            arguments.record_schema,
            arguments.minutes,
        )
    else:
        records = run_telemetry(
            loggers, end_time, service, arguments.output, arguments.minutes
        )
        TelemetryReadings(spark, arguments.output).upsert(records)


def _run_query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of recorded tables."""
    _write_or_show(QUERIES[arguments.name](spark, arguments.data), arguments.output)


def _write_or_show(rows: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        rows.write.parquet(output_dir)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
