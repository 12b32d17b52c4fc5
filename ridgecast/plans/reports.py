"""Variants of the forecast job. Each writes station reports and reads them back as a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    map_from_arrays,
    split,
    to_date,
    try_element_at,
    when,
)

from ridgecast.catalogue import Catalogue, Measure
from ridgecast.jobs.fetch import REPLAY_POLICY
from ridgecast.jobs.forecast import ReportStyle, refresh_reports, run_forecast
from ridgecast.operators.forecast.daily import DailyRules
from ridgecast.operators.forecast.samples import collect_run_dates
from ridgecast.plans.defaults import BY_DAY_RULES, RUN_DATE, TEMPERATURE, UTC_OFFSET
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.reports import read_reports
from ridgecast.sources.workspace import scratch_folder


def forecast_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the forecast job end to end, producing 16-day station reports with one row per measure."""
    style = ReportStyle()
    report_rows = _run(Dataset(spark, data_dir), run_date, style)
    return report_rows.select(
        "station", "position", col("label").alias("measure"), *_lead_day_columns(style)
    )


def forecast_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a report directory for each successive run, using layer names as labels and 08:00 snapshots."""
    data = Dataset(spark, data_dir)
    samples = data["forecast_samples"]
    catalogue = data.catalogue()
    stations = data.stations()
    style = ReportStyle(labels="layer", daily=DailyRules(snapshot_clock=-UTC_OFFSET))
    reports_dir = scratch_folder(spark, "reports", create=True)
    for run_date in collect_run_dates(samples):
        refresh_reports(samples, run_date, catalogue, stations, reports_dir, style)
    return read_reports(spark, reports_dir).select(
        "station",
        "position",
        to_date(col("headers")[0]).alias("run_date"),
        col("label").alias("measure"),
        *_lead_day_columns(style),
    )


def forecast_report_by_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the forecast job with one row per day and one column per measure, reporting total snow and raw wind."""

    def build_measure_column(measure: Measure) -> Column:
        header = measure.label("layer")
        cell = try_element_at("by_header", lit(header))
        typed_value = (
            split(cell, ",").cast("array<double>")
            if measure.stat == "mode"
            else cell.cast("double")
        )
        return typed_value.alias(header.replace(".", "_"))

    style = ReportStyle(rows="days", labels="layer", layer_rules=BY_DAY_RULES)
    report_rows = _run(Dataset(spark, data_dir), run_date, style)
    measures = style.reported(Catalogue(())).measures
    return report_rows.withColumn(
        "by_header", map_from_arrays("headers", "cells")
    ).select(
        "station", to_date("label").alias("day"), *map(build_measure_column, measures)
    )


def temperature_outlook(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    layer: str = TEMPERATURE,
) -> DataFrame:
    """Run the forecast job for a single layer and return each station's daily low and high for the next 16 days."""
    report_rows = _run(
        Dataset(spark, data_dir),
        run_date,
        ReportStyle(labels="layer", layer_rules={layer: "min_max"}),
    )
    min_max_exprs = (
        F.max(
            when(col("label") == f"{layer}_{stat}", col("cells").cast("double"))
        ).alias(f"temp_{stat}")
        for stat in ("min", "max")
    )
    cells = report_rows.select(
        "station", "label", inline(arrays_zip("headers", "cells"))
    )
    return cells.groupBy("station", to_date("headers").alias("day")).agg(*min_max_exprs)


def _run(data: Dataset, run_date: date, style: ReportStyle) -> DataFrame:
    catalogue = data.catalogue()
    reports_dir = run_forecast(
        data.spark,
        run_date,
        station_list=data.export_station_list(),
        catalogue=catalogue,
        service=data.map_service(run_date, style.reported(catalogue).names),
        output_folder=scratch_folder(data.spark, "forecast"),
        style=style,
        policy=REPLAY_POLICY,
        preflight=False,
    )
    return read_reports(data.spark, reports_dir)


def _lead_day_columns(style: ReportStyle) -> list[Column]:
    return [
        col("cells")[lead_day].alias(f"day_{lead_day:02d}")
        for lead_day in range(style.daily.horizon_days)
    ]
