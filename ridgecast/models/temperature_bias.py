"""Correct forecast temperature bias with a per-station linear regression fitted to observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from ridgecast.operators.forecast.samples import STEP_KEY
from ridgecast.operators.keyed import lookup
from ridgecast.operators.verification import VERIFICATION_KEY

_NO_CORRECTION = {"intercept": 0.0, "slope": 1.0, "pairs": 0}


def fit_corrections(
    samples: DataFrame, observations: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Fit a least-squares regression of observed on forecast values per station, or the identity if data is insufficient."""
    can_fit = (count("*") >= min_pairs) & (F.min("value") < F.max("value"))
    return (
        samples.join(observations, VERIFICATION_KEY)
        .groupBy("station")
        .agg(
            when(can_fit, regr_intercept("observed", "value")).alias("intercept"),
            when(can_fit, regr_slope("observed", "value")).alias("slope"),
            count("*").alias("pairs"),
        )
        .fillna(_NO_CORRECTION)
    )


def apply_corrections(samples: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each sample with its bias-corrected value. Stations without a correction keep the forecast value."""
    joined_df = lookup(
        samples, corrections, ["station"], spread_by="valid_time", how="left"
    ).fillna(_NO_CORRECTION)
    corrected = col("intercept") + col("slope") * col("value")
    return joined_df.select(
        *STEP_KEY,
        col("value").alias("forecast"),
        corrected.alias("corrected"),
        *_NO_CORRECTION,
    )
