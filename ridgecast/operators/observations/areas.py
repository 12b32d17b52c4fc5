"""Cross-station estimates: area freezing levels and temperature imputation from neighbouring stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    floor,
    inline,
    isnan,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from ridgecast.functions.times import DAY, HOUR, floor_time, periods_between
from ridgecast.operators.forecast.stations import BOX_HALF_WIDTH
from ridgecast.operators.keyed import deduplicate_by_key, lookup, top_n_per_key
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limits,
    mask_implausible_readings,
    get_registered_observations,
)
from ridgecast.operators.spatial import Grid
from ridgecast.operators.timeline import with_previous_row
from ridgecast.sources.workspace import materialise

# Station names end with the elevation, e.g. "High Pass (655m)".
_ELEVATION_PATTERN = r"\(([0-9]{1,4})m\)\z"
_WEEK = 7 * DAY
_STATION_KEY = ["station_number"]


def estimate_freezing_levels(
    observations: DataFrame,
    register: DataFrame,
    groups: DataFrame,
    min_elevation_span: int = 300,
    max_gradient: float = -2.0,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Estimate the freezing level per station group and hour by regressing mean temperature on elevation.

    The station elevations must span at least ``min_elevation_span`` metres. ``gradient`` is in degrees per kilometre
    and is positive during an inversion. ``freezing_level`` is the elevation at which the fitted temperature is 0. It
    is null if the gradient is above ``max_gradient``, i.e. too weak for a reliable estimate.
    """
    elevation = (
        regexp_extract("station", _ELEVATION_PATTERN, 1).try_cast("int").alias("height")
    )
    elevations = materialise(
        groups.select(col("station").alias("name"), "group_name", elevation).dropna(),
        "heights",
    )
    registered = get_registered_observations(
        observations, register.join(elevations, "name", "left_semi"), "temp"
    )
    deduplicated = deduplicate_by_key(
        registered.select("name", "obs_time", "ingest_seq", "temp"),
        ["name", "obs_time"],
        "ingest_seq",
    )
    hourly_temps = (
        mask_implausible_readings(deduplicated, limits)
        .dropna(subset=["temp"])
        .groupBy("name", floor_time(col("obs_time"), HOUR).alias("hour_time"))
        .agg(avg("temp").alias("temp"))
    )
    slope = regr_slope("temp", "height")
    gradient = _round_six_decimals(slope * 1_000)
    freezing_level = _round_six_decimals(
        try_divide(-regr_intercept("temp", "height"), slope)
    )
    return (
        lookup(hourly_temps, elevations, ["name"], spread_by="hour_time")
        .groupBy("group_name", "hour_time")
        .agg(
            count("*").alias("stations"),
            F.min("height").alias("lowest"),
            F.max("height").alias("highest"),
            gradient.alias("gradient"),
            when(gradient <= max_gradient, freezing_level).alias("freezing_level"),
        )
        .filter(col("highest") - col("lowest") >= min_elevation_span)
    )


def impute_outage_temperatures(
    series: DataFrame,
    locations: DataFrame,
    max_gap: timedelta = 6 * HOUR,
    min_pairs: int = 48,
    min_correlation: float = 0.7,
    max_distance: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Impute on-the-hour temperatures in gaps longer than ``max_gap`` from the best-correlated donor with a reading.

    A donor is a differently named station within ``max_distance``. It must share at least ``min_pairs`` on-the-hour
    readings with the target station, with a correlation of at least ``min_correlation``. The imputed value comes from
    a least-squares fit over those readings.
    """
    grid = Grid(max_distance)
    temperatures = materialise(
        series.select("station_number", "obs_time", "temp").dropna(), "temperatures"
    )
    intervals = with_previous_row(
        temperatures.drop("temp"), _STATION_KEY, "obs_time"
    ).select(
        "station_number",
        col("previous.obs_time").alias("since"),
        col("obs_time").alias("until"),
    )
    outages = materialise(
        intervals.filter(col("until") - col("since") > lit(max_gap)), "outages"
    )
    weekly_temps = materialise(
        _build_weekly_arrays(temperatures).join(
            locations.withColumn("cell", grid.cell()), _STATION_KEY
        ),
        "station-weeks",
    )
    regressions = _fit_neighbour_regressions(
        weekly_temps.join(outages, _STATION_KEY, "left_semi"), weekly_temps, grid
    )
    donors = regressions.filter(
        (col("pairs") >= min_pairs) & (col("correlation") >= min_correlation)
    )

    candidates = (
        donors.join(_explode_outages_by_week(outages, weekly_temps), _STATION_KEY)
        .join(
            weekly_temps.select(col("station_number").alias("donor"), "week", "temps"),
            ["donor", "week"],
        )
        .select("*", posexplode("temps").alias("hour", "donated"))
        .withColumn("hour_time", col("week") + lit(HOUR) * col("hour"))
        .filter("donated IS NOT NULL AND since < hour_time AND hour_time < until")
        .withColumn("temp", col("intercept") + col("slope") * col("donated"))
        .select("station_number", "hour_time", "temp", "donor", "correlation", "pairs")
    )
    return top_n_per_key(
        candidates, ["station_number", "hour_time"], [desc("correlation"), "donor"], 1
    ).drop("place")


def _round_six_decimals(value: Column) -> Column:
    """Round to six decimals, rounding to nine first to remove floating-point noise.

    Two-station fits often land exactly on a rounding tie, where summation order must not affect the result.
    """
    return F.round(F.round(value, 9), 6)


def _build_weekly_arrays(temperatures: DataFrame) -> DataFrame:
    """Collect on-the-hour readings into a ``temps`` array per station and ``week``, with nulls for missing hours."""
    obs_time = col("obs_time")
    week = floor_time(obs_time, _WEEK)
    entry = struct(periods_between(week, obs_time, HOUR).cast("int"), "temp")
    grouped = temperatures.filter(obs_time == floor_time(obs_time, HOUR)).groupBy(
        "station_number", week.alias("week")
    )
    temps_by_hour = grouped.agg(map_from_entries(collect_list(entry)).alias("temps"))
    hours = sequence(lit(0), lit(_WEEK // HOUR - 1))
    return temps_by_hour.withColumn(
        "temps", transform(hours, lambda hour: try_element_at("temps", hour))
    )


def _explode_outages_by_week(outages: DataFrame, weekly_temps: DataFrame) -> DataFrame:
    """Explode each outage into one row per overlapping ``week``, so it joins only to those weeks of donor history.

    A clock reset can produce an outage spanning decades, so weeks with no readings from any station are dropped.
    """
    first_week = floor_time(col("since"), _WEEK)
    week_offsets = sequence(
        lit(0), floor(periods_between(first_week, col("until"), _WEEK))
    )
    outage_weeks = outages.withColumn(
        "week",
        explode(
            transform(week_offsets, lambda offset: first_week + lit(_WEEK) * offset)
        ),
    )
    # Safe to broadcast: four-digit years allow fewer than 522,000 distinct weeks.
    return outage_weeks.join(
        broadcast(weekly_temps.select("week").distinct()), "week", "left_semi"
    )


def _fit_neighbour_regressions(
    target_weekly_temps: DataFrame, weekly_temps: DataFrame, grid: Grid
) -> DataFrame:
    """Compute the linear fit and correlation of each target station and neighbouring ``donor`` over shared hours.

    Every neighbour must be evaluated, but the join shuffles only per-station weekly arrays. The paired hourly
    readings are partially aggregated in the task that joins them.
    """
    targets_by_cell = target_weekly_temps.withColumn(
        "cell", explode(grid.around(col("cell")))
    )
    neighbours = weekly_temps.select(
        "cell",
        "week",
        struct("station_number", "name", "x", "y", "temps").alias("other"),
    )
    temp_pairs = inline(arrays_zip("temps", "other.temps")).alias("own", "theirs")
    shared_hours = (
        lookup(
            targets_by_cell, neighbours, ["cell", "week"], spread_by="station_number"
        )
        .filter(
            (col("other.name") != col("name"))
            & grid.reaches(col("other.x"), col("other.y"))
        )
        .select(
            "station_number", col("other.station_number").alias("donor"), temp_pairs
        )
        .dropna()
    )
    both_vary = (F.min("own") < F.max("own")) & (F.min("theirs") < F.max("theirs"))
    correlation = try_divide(
        covar_pop("own", "theirs"), stddev_pop("own") * stddev_pop("theirs")
    )
    return shared_hours.groupBy("station_number", "donor").agg(
        count("*").alias("pairs"),
        when(both_vary & ~isnan(correlation), F.round(correlation, 6)).alias(
            "correlation"
        ),
        regr_slope("own", "theirs").alias("slope"),
        regr_intercept("own", "theirs").alias("intercept"),
    )
