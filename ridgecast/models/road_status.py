"""Classify the road surface state from a station's other sensors."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    btrim,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    when,
)

from ridgecast.functions.numbers import finite_or_null, is_finite
from ridgecast.functions.times import HOUR
from ridgecast.operators.keyed import spread
from ridgecast.operators.observations.cleaning import station_series
from ridgecast.operators.timeline import TrailingWindow

ROAD_STATES = ["dry", "wet", "snow", "ice", "frost"]

_SENSORS = [
    "pavement_temp_1",
    "freezing_point_1",
    "temp",
    "dew_point",
    "humidity",
    "hourly_precip",
    "new_precip",
    "precip_detector_ratio",
]
_LOOKBACK_WINDOWS = (3 * HOUR, 12 * HOUR)
# Lower than any real reading, so a tree split can isolate missing values.
_MISSING_SENTINEL = -9999.0


def build_road_examples(observations: DataFrame) -> DataFrame:
    """Build ``features`` and the ``reported`` label (null if unknown) for rows with a pavement temperature.

    Features are the sensor readings, the pavement temperature's margins to the dew and freezing points, and the
    fraction of recent observations with precipitation. To avoid leakage, none uses future rows or a reported state.
    """
    # Encode the state as an integer so deduplication can still use a hash aggregation.
    state_no = array_position(lit(ROAD_STATES), lower(btrim("road_status", lit(" \t"))))
    series_df = station_series(
        observations.withColumn("state_no", state_no.cast("int")), *_SENSORS, "state_no"
    )
    has_precip = (col("hourly_precip") > 0) | (
        finite_or_null(col("precip_detector_ratio")) > 0
    )
    road_df = series_df.filter(is_finite(col("pavement_temp_1"))).withColumn(
        "falling", when(has_precip, True)
    )

    window = TrailingWindow(["station_number"], "obs_time", max(_LOOKBACK_WINDOWS))
    precip_fractions = {
        f"wet_share_{index}": window.count("falling", period)
        / window.count("obs_time", period)
        for index, period in enumerate(_LOOKBACK_WINDOWS)
    }
    margins = [
        col("pavement_temp_1") - col(threshold_col)
        for threshold_col in ("dew_point", "freezing_point_1")
    ]
    features = [*map(col, _SENSORS), *margins, *map(col, precip_fractions)]
    return window.apply(road_df, **precip_fractions).select(
        "station_number",
        "obs_time",
        get(lit(ROAD_STATES), col("state_no") - 1).alias("reported"),
        array(
            *(
                coalesce(finite_or_null(feature), lit(_MISSING_SENTINEL))
                for feature in features
            )
        ).alias("features"),
    )


def fit_road_model(
    examples: DataFrame, max_depth: int = 8
) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree to the labelled examples, or return None if there are none."""
    labelled_df = examples.filter(col("reported").isNotNull())
    if labelled_df.isEmpty():
        return None
    # The tree samples its split candidates, so partition and sort deterministically for a reproducible fit.
    sorted_df = spread(labelled_df, "station_number", "obs_time").sortWithinPartitions(
        "station_number", "obs_time"
    )
    label = (array_position(lit(ROAD_STATES), col("reported")) - 1).cast("double")
    training_df = sorted_df.select(
        array_to_vector("features").alias("features"),
        label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": ROAD_STATES}}
        ),
    )
    return DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=64, minInstancesPerNode=5, seed=0
    ).fit(training_df)


def predict_road_states(
    examples: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Return each example's ``reported`` and ``predicted`` state. Predictions are null if ``model`` is None."""
    if model is None:
        predictions_df = examples.withColumn("prediction", lit(None))
    else:
        predictions_df = model.transform(
            examples.withColumn("features", array_to_vector("features"))
        )
    predicted = get(lit(ROAD_STATES), col("prediction").cast("int"))
    return predictions_df.select(
        "station_number", "obs_time", "reported", predicted.alias("predicted")
    )


def compute_accuracy_by_state(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per reported state, plus an overall rollup row with a null state."""
    matches = col("predicted").eqNullSafe(col("reported")).cast("double")
    labelled_df = predictions.filter(col("reported").isNotNull()).withColumn(
        "matches", matches
    )
    return labelled_df.rollup("reported").agg(
        count("*").alias("rows"), avg("matches").alias("match_rate")
    )
