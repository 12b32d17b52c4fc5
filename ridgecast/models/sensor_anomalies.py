"""Score observations for sensor faults that fixed thresholds miss.

Each monitored reading has several predictors: related readings in the same row, its own lagged value, and the
deviation of nearby stations from their means in the same hour. A simple linear regression is fitted per station,
reading and predictor. A reading's score is the lower median of its absolute standardised residuals, so a single
faulty predictor cannot cause a valid reading to be flagged.

A flatlined sensor matches its lagged value, so it is scored separately using each station's estimated probability
of repeating a value. A run of repeats during which the companion readings changed gets the same score as an
equally improbable residual.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    covar_pop,
    first,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    posexplode,
    regr_intercept,
    regr_slope,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from ridgecast.functions.numbers import finite_or_null
from ridgecast.functions.times import DAY, HOUR, floor_time
from ridgecast.operators.forecast.stations import BOX_HALF_WIDTH
from ridgecast.operators.keyed import lookup
from ridgecast.operators.observations.cleaning import station_series
from ridgecast.operators.spatial import Grid
from ridgecast.operators.timeline import TrailingWindow
from ridgecast.sources.workspace import materialise_bucketed, short_lived_copies


@dataclass(frozen=True)
class Sensor:
    """Anomaly detection settings for a monitored reading.

    ``companions`` are related columns in the same row, and ``noise`` is the noise floor for residuals.
    ``rests_at`` is a value that may legitimately repeat. Setting ``restless`` to False disables the flatline check.
    """

    companions: tuple[str, ...]
    noise: float
    rests_at: float | None = None
    restless: bool = True


SENSORS = {
    "temp": Sensor(("dew_point", "pavement_temp_1"), noise=0.5),
    "wind_speed": Sensor(("wind_max",), noise=2.0, rests_at=0.0),
    "snowpack": Sensor((), noise=3.0, restless=False),
    "humidity": Sensor((), noise=3.0, rests_at=100.0),
    "pressure": Sensor((), noise=1.0),
    "pavement_temp_1": Sensor(("pavement_temp_2", "temp"), noise=0.5),
}

_LOOKBACK_WINDOW = 3 * HOUR
_MAX_RUN_DURATION = DAY
_ROWS_PER_BUCKET = 250_000
_FLATLINE_CHECK_SENSORS = [name for name, sensor in SENSORS.items() if sensor.restless]
_CHECKS = [
    (name, predictor)
    for name, sensor in SENSORS.items()
    for predictor in (*sensor.companions, f"earlier_{name}", f"nearby_{name}")
]


def build_sensor_features(
    observations: DataFrame, locations: DataFrame, cell_size: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Build one row per station and time with the monitored readings, predictors and consecutive repeat counts.

    Rows are partitioned by station while still narrow and stored bucketed, so fitting and scoring need no further
    shuffle. Deduplicating first limits each station to 1,440 rows per day.
    """
    spark = observations.sparkSession
    num_buckets = max(
        spark.sparkContext.defaultParallelism,
        ceil(observations.count() / _ROWS_PER_BUCKET),
    )
    columns = sorted(
        {*SENSORS, *(name for sensor in SENSORS.values() for name in sensor.companions)}
    )
    series_df = station_series(observations, *columns).withColumns(
        {name: finite_or_null(col(name)) for name in columns}
    )
    window = TrailingWindow(["station_number"], "obs_time", _MAX_RUN_DURATION)
    lag_cols = {
        f"earlier_{name}": window.previous(name, _LOOKBACK_WINDOW) for name in SENSORS
    }
    repeat_cols = {
        f"repeats_{name}": _count_consecutive_repeats(window, name)
        for name in _FLATLINE_CHECK_SENSORS
    }
    with short_lived_copies(spark):
        bucketed_df = materialise_bucketed(
            series_df.drop("ingest_seq"),
            "station_number",
            num_buckets,
            "sensor-readings",
        )
        readings_df = bucketed_df.withColumn("hour", floor_time(col("obs_time"), HOUR))
        # A join would shuffle by station and hour. This window and the next both reuse the partitioning by station.
        with_nearby_df = (
            readings_df.unionByName(
                _compute_nearby_deviations(readings_df, locations, Grid(cell_size)),
                allowMissingColumns=True,
            )
            .repartition(num_buckets, "station_number")
            .withColumn(
                "nearby",
                first("nearby", True).over(
                    Window.partitionBy("station_number", "hour")
                ),
            )
            .filter(col("obs_time").isNotNull())
        )
        features_df = (
            window.apply(with_nearby_df, **lag_cols, **repeat_cols)
            .select("*", "nearby.*")
            .drop("nearby")
        )
        return materialise_bucketed(
            features_df, "station_number", num_buckets, "witnessed", keep=True
        )


def _count_consecutive_repeats(window: TrailingWindow, reading: str) -> Column:
    """Count consecutive repeats of a reading, skipping rows where all its companions are also unchanged."""
    sensor = SENSORS[reading]
    unchanged = {
        name: col(name) == window.previous(name)
        for name in (reading, *sensor.companions)
    }
    is_stuck = coalesce(unchanged[reading], lit(False)) & ~col(reading).eqNullSafe(
        sensor.rests_at
    )
    companions_unchanged = array_min(
        array(*(unchanged[name] for name in sensor.companions)).cast("array<boolean>")
    )
    return window.streak(
        counts=is_stuck & ~companions_unchanged.eqNullSafe(True), breaks=~is_stuck
    )


def _compute_nearby_deviations(
    readings: DataFrame, locations: DataFrame, grid: Grid
) -> DataFrame:
    """Compute ``nearby`` per station and hour: the average deviation of neighbouring stations from their own means.

    Summing the surrounding grid cells and subtracting the station's own contribution avoids a pairwise self-join.
    """
    means_df = readings.groupBy("station_number").agg(
        *(avg(name).alias(f"usual_{name}") for name in SENSORS)
    )
    stations_df = means_df.join(
        locations.select("station_number", grid.cell().alias("cell")), "station_number"
    )
    hourly_df = readings.groupBy("station_number", "hour").agg(
        *(avg(name).alias(name) for name in SENSORS)
    )
    contributions = {}
    for name in SENSORS:
        contributions[f"sum_{name}"] = coalesce(
            col(name) - col(f"usual_{name}"), lit(0.0)
        )
        contributions[f"count_{name}"] = col(name).isNotNull().cast("int")
    contributions_df = lookup(
        hourly_df, stations_df, ["station_number"], spread_by="hour"
    ).withColumns(contributions)
    neighbourhood_df = grid.with_sums_around(
        contributions_df, ["hour"], list(contributions)
    )

    def leave_one_out_mean(name: str) -> Column:
        total, count = (
            col("around")[field] - col(field)
            for field in (f"sum_{name}", f"count_{name}")
        )
        return try_divide(total, count).alias(f"nearby_{name}")

    return neighbourhood_df.select(
        "station_number",
        "hour",
        struct(*map(leave_one_out_mean, SENSORS)).alias("nearby"),
    )


def fit_sensor_models(features: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Fit a linear regression per station, reading and predictor, with residual standard deviation ``spread``.

    Each reading with a flatline check gets an additional row with its repeat probability in ``chance``.
    """
    return _fit_linear_regressions(features, min_pairs).unionByName(
        _fit_repeat_probabilities(features, min_pairs), allowMissingColumns=True
    )


def _fit_repeat_probabilities(features: DataFrame, min_pairs: int) -> DataFrame:
    repeat_stats = (
        struct(
            lit(_check_name(name, "repeats")).alias("check"),
            F.count(name).alias("pairs"),
            ((count_if(col(f"repeats_{name}") > 0) + 1) / (F.count(name) + 2)).alias(
                "chance"
            ),
        )
        for name in _FLATLINE_CHECK_SENSORS
    )
    station_stats_df = features.groupBy("station_number").agg(
        array(*repeat_stats).alias("chances")
    )
    return station_stats_df.select("station_number", inline("chances")).filter(
        col("pairs") >= min_pairs
    )


def _fit_linear_regressions(features: DataFrame, min_pairs: int) -> DataFrame:
    pairs = array(
        *(
            struct(col(name).alias("y"), col(predictor).alias("x"))
            for name, predictor in _CHECKS
        )
    )
    y, x = col("pair.y"), col("pair.x")
    residual_variance = var_pop(y) - regr_slope(y, x) * covar_pop(y, x)
    return (
        features.select("station_number", posexplode(pairs).alias("check", "pair"))
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("station_number", "check")
        .agg(
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("spread"),
            F.count("*").alias("pairs"),
        )
        .filter((col("pairs") >= min_pairs) & col("slope").isNotNull())
        .withColumn(
            "check", get(lit([_check_name(*check) for check in _CHECKS]), col("check"))
        )
    )


def _check_name(reading: str, predictor: str) -> str:
    return f"{reading}_from_{predictor}"


def score_readings(
    features: DataFrame, models: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each row's highest anomaly ``score``, with the ``suspect`` reading and its actual and ``expected`` values.

    Rows with no available predictors get a null score and are not flagged as ``anomalous``.
    """
    params = struct("intercept", "slope", "spread", "chance")
    params_map_df = models.groupBy("station_number").agg(
        map_from_entries(collect_list(struct("check", params))).alias("lines")
    )
    check_names = [_check_name(*check) for check in _CHECKS] + [
        _check_name(name, "repeats") for name in _FLATLINE_CHECK_SENSORS
    ]
    params_df = params_map_df.select(
        "station_number",
        *(try_element_at("lines", lit(name)).alias(name) for name in check_names),
    )
    residual_scores = transform(array(*map(_score_residuals, SENSORS)), _lower_median)
    all_scores = concat(
        residual_scores, array(*map(_score_flatline, _FLATLINE_CHECK_SENSORS))
    )
    return (
        lookup(
            features, params_df, ["station_number"], spread_by="obs_time", how="left"
        )
        .withColumn("worst", array_max(all_scores))
        .select("station_number", "obs_time", "worst.*")
        .withColumn("anomalous", coalesce(col("score") > threshold, lit(False)))
    )


def _score_residuals(reading: str) -> Column:
    """Return the expected value and absolute standardised residual for each available predictor of a reading."""

    def score_against(predictor: str) -> Column:
        params = col(_check_name(reading, predictor))
        expected = params.intercept + params.slope * col(predictor)
        score = F.abs(col(reading) - expected) / greatest(
            params.spread, lit(SENSORS[reading].noise)
        )
        return _anomaly_struct(reading, score, expected)

    results = array(
        *(score_against(predictor) for name, predictor in _CHECKS if name == reading)
    )
    return F.filter(results, lambda result: result.score.isNotNull())


def _score_flatline(reading: str) -> Column:
    """Score a run of repeated values. ``expected`` is null because this check predicts no specific value."""
    neg_log_likelihood = -col(f"repeats_{reading}") * log(
        col(_check_name(reading, "repeats")).chance
    )
    return when(
        neg_log_likelihood > 0,
        _anomaly_struct(
            reading, sqrt(2 * neg_log_likelihood), lit(None).cast("double")
        ),
    )


def _anomaly_struct(reading: str, score: Column, expected: Column) -> Column:
    fields = {
        "score": score,
        "suspect": lit(reading),
        "value": col(reading),
        "expected": expected,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))
