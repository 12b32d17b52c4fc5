"""Calibrate the ensemble's wet-day probability against observed outcomes."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from ridgecast.operators.forecast.samples import STEP_KEY, lead_day
from ridgecast.operators.verification import VERIFICATION_KEY
from ridgecast.sources.stored_table import StoredTable
from ridgecast.sources.workspace import materialise


@dataclass(frozen=True)
class Calibration:
    """Logistic regression that predicts a wet day from the forecast probability and the lead time in days.

    With no training examples (``cases == 0``), the forecast probability is returned unchanged.
    """

    intercept: float = 0.0
    per_chance: float = 0.0
    per_lead_day: float = 0.0
    cases: int = 0

    @classmethod
    def fit(cls, forecasts: DataFrame, outcomes: DataFrame) -> Calibration:
        """Fit by unregularised maximum likelihood. Identical examples form one weighted row to keep iterations cheap."""
        features = array("chance", lead_day().cast("double")).alias("features")
        training_df = materialise(
            forecasts.join(outcomes, VERIFICATION_KEY).groupBy(features, "wet").count(),
            "wet-day-cases",
        )
        num_examples = training_df.agg(F.sum("count")).first()[0]
        if not num_examples:
            return cls()
        regression = LogisticRegression(
            labelCol="wet", weightCol="count", family="binomial", tol=1e-9, maxIter=200
        )
        model = regression.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        return cls(
            model.intercept, *model.coefficients.toArray().tolist(), num_examples
        )

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Return each forecast's raw ``chance`` and its ``calibrated`` probability."""
        log_odds = (
            self.intercept
            + self.per_chance * col("chance")
            + self.per_lead_day * lead_day()
        )
        calibrated = 1 / (1 + exp(-log_odds)) if self.cases else col("chance")
        return forecasts.select(*STEP_KEY, "chance", calibrated.alias("calibrated"))

    def save(self, spark: SparkSession, path: str) -> None:
        model_df = spark.range(1).select(
            *(lit(value).alias(name) for name, value in asdict(self).items())
        )
        StoredTable(spark, path).overwrite(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibration:
        return cls(**StoredTable(spark, path).read().first().asDict())
