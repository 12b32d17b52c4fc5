"""Forecast verification against station observations, joined on station name."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sqrt,
    struct,
    to_date,
    when,
)

from ridgecast.catalogue import Catalogue
from ridgecast.functions.numbers import exact_sum
from ridgecast.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    time_of_day,
)
from ridgecast.operators.forecast.daily import DailyRules, daily_forecast, report_day
from ridgecast.operators.forecast.samples import (
    STEP_KEY,
    current_samples,
    lead_day,
    pivot_layers,
)
from ridgecast.operators.keyed import deduplicate_by_key, keep_latest_by_key
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    deduplicate_observations,
    mask_implausible_readings,
    get_registered_observations,
)

VERIFICATION_KEY = ["station", "valid_time"]


def get_observed_values(
    observations: DataFrame, reading: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the first ``observed`` value that passes cleaning for each ``station`` and ``valid_time``.

    The input comes from ``cleaning.get_registered_observations``. A later duplicate never fills a missing value
    in the first record.
    """
    cleaned = mask_implausible_readings(
        deduplicate_observations(observations), limits
    ).select(
        col("name").alias("station"),
        col("obs_time").alias("valid_time"),
        "ingest_seq",
        col(reading).alias("observed"),
    )
    return deduplicate_by_key(cleaned.dropna(), VERIFICATION_KEY, "ingest_seq").drop(
        "ingest_seq"
    )


def get_observed_temperature(observations: DataFrame, register: DataFrame) -> DataFrame:
    """Return observed air temperatures; see ``get_observed_values``."""
    return get_observed_values(
        get_registered_observations(observations, register, "temp"), "temp"
    )


def _join_observed_values(
    forecasts: DataFrame, observed: DataFrame, rules: DailyRules
) -> DataFrame:
    with_lead_day = forecasts.withColumn("lead_day", lead_day())
    return with_lead_day.filter(
        col("lead_day").between(0, rules.horizon_days - 1)
    ).join(observed, VERIFICATION_KEY)


def compute_error_metrics(
    samples: DataFrame, observed: DataFrame, rules: DailyRules = DailyRules()
) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error per station, layer and lead day."""
    error = col("value") - col("observed")
    return (
        _join_observed_values(samples, observed, rules)
        .groupBy("station", "layer", "lead_day")
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compute_interval_coverage(
    samples: DataFrame,
    observed: DataFrame,
    lower: str,
    upper: str,
    rules: DailyRules = DailyRules(),
) -> DataFrame:
    """Count observations below, inside and above the interval between two layers, per station and lead day."""
    intervals = pivot_layers(samples, lower=lower, upper=upper).filter(
        col("lower") <= col("upper")
    )
    return (
        _join_observed_values(intervals, observed, rules)
        .groupBy("station", "lead_day")
        .agg(
            count_if(col("observed") < col("lower")).alias("below"),
            count_if(col("observed").between(col("lower"), col("upper"))).alias(
                "inside"
            ),
            count_if(col("observed") > col("upper")).alias("above"),
            avg(col("upper") - col("lower")).alias("mean_width"),
        )
    )


def get_wet_day_probabilities(samples: DataFrame, layer: str) -> DataFrame:
    """Return the forecast probability (``chance``, 0 to 1) that the day ending at midnight ``valid_time`` is wet."""
    midnight_samples = samples.filter(
        time_of_day(col("valid_time")) == lit(timedelta(0))
    )
    percentages = current_samples(midnight_samples, layer).filter(
        col("value").between(0, 100)
    )
    return percentages.select(
        *STEP_KEY, col("value").alias("percent"), (col("value") / 100).alias("chance")
    )


def label_wet_days(
    observations: DataFrame,
    register: DataFrame,
    wet_mm: float = 1.0,
    min_readings: int = 20,
) -> DataFrame:
    """Label whether the day ending at ``valid_time`` was ``wet``, for days with at least ``min_readings`` readings."""
    precip = get_observed_values(
        get_registered_observations(observations, register, "hourly_precip"),
        "hourly_precip",
    )
    return (
        precip.groupBy("station", ceil_time(col("valid_time"), DAY).alias("valid_time"))
        .agg(
            count("*").alias("amounts"),
            (exact_sum(col("observed")) >= wet_mm).cast("double").alias("wet"),
        )
        .filter(col("amounts") >= min_readings)
        .drop("amounts")
    )


def compute_reliability(probabilities: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the observed wet-day frequency and Brier score for each 10% bin of forecast probability."""
    return (
        probabilities.join(outcomes, VERIFICATION_KEY)
        .groupBy(least(floor(col("percent") / 10), lit(9)).cast("int").alias("bin"))
        .agg(
            count("*").alias("cases"),
            avg("chance").alias("mean_chance"),
            avg("wet").alias("wet_share"),
            avg(F.pow(col("chance") - col("wet"), 2)).alias("brier"),
        )
    )


def join_forecast_as_of(
    cleaned: DataFrame, samples: DataFrame, max_age: timedelta = 3 * HOUR
) -> DataFrame:
    """As-of join each observation with a station name to the latest run's last sample less than ``max_age`` old.

    Samples are collected into an array per station and time slot, and each observation searches its slot's array.
    Observations fall on whole minutes, so an array needs at most one sample per run and minute.
    """
    by_minute = samples.drop("layer").withColumn(
        "minute", ceil_time(col("valid_time"), MINUTE)
    )
    slot_start = floor_time(col("valid_time"), max_age)
    candidates = (
        keep_latest_by_key(by_minute, ["run_date", "station", "minute"], "valid_time")
        .withColumn("slot", explode(array(slot_start, slot_start + lit(max_age))))
        .groupBy("station", "slot")
        .agg(
            collect_list(
                struct("run_date", "valid_time", col("value").alias("forecast"))
            ).alias("known")
        )
    )
    obs_time = col("obs_time")

    def is_eligible(sample: Column) -> Column:
        age = obs_time - sample.valid_time
        return (
            (sample.run_date <= to_date(obs_time))
            & (sample.valid_time <= obs_time)
            & (age < lit(max_age))
        )

    named_obs = cleaned.dropna(subset="name").select(
        "ingest_seq", col("name").alias("station"), "obs_time", "temp"
    )
    return (
        named_obs.withColumn("slot", floor_time(obs_time, max_age))
        .join(candidates, ["station", "slot"], "left")
        .withColumn("winner", array_max(F.filter("known", is_eligible)))
        .select(*named_obs.columns, "winner.*")
    )


def build_daily_outlook(
    samples: DataFrame,
    catalogue: Catalogue,
    stations: DataFrame,
    day: date,
    metrics: Mapping[str, tuple[str, str]],
    rules: DailyRules = DailyRules(),
) -> DataFrame:
    """Return each station's latest run covering ``day``, with one column per (layer, stat) pair in ``metrics``.

    A metric missing from that run stays null; there is no fallback to older runs.
    """

    def pivot_metric(layer: str, stat: str) -> Column:
        value = col("value_text" if stat == "mode" else "value_num")
        return F.max(when((col("layer") == layer) & (col("stat") == stat), value))

    in_horizon = samples.filter(
        col("run_date").between(day - (rules.horizon_days - 1) * DAY, day)
    )
    latest_runs = in_horizon.groupBy("station").agg(F.max("run_date").alias("run_date"))
    metric_layers = catalogue.only(layer for layer, _ in metrics.values())
    day_samples = in_horizon.filter(
        col("layer").isin(metric_layers.names)
        & (report_day(metric_layers, rules) == day)
    )
    outlooks = (
        daily_forecast(day_samples, metric_layers, stations, rules)
        .filter(col("day") == day)
        .groupBy("station", "run_date")
        .agg(
            *(
                pivot_metric(*layer_stat).alias(name)
                for name, layer_stat in metrics.items()
            )
        )
    )
    return latest_runs.join(outlooks, ["station", "run_date"], "left")
