"""Next-day loss limits: a return quantile model and backtesting of predicted limits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.finance import ANNUALISATION_FACTOR
from riskloom.models.boosting import PREDICTION_COL, Boosting, fit, predict

_MIN_SQRT_VALUE = 1e-2


@dataclass(frozen=True)
class QuantileModel:
    """Predicts a quantile of the next-day return as ``multiple`` times the predicted magnitude of that return.

    MLlib's trees have no quantile loss, so they predict the magnitude instead, and ``multiple`` is the empirical
    quantile of returns standardised by that prediction, as in filtered historical simulation. The trees are fitted
    to the square root of the absolute return, so every label contributes but a few bad prices cannot dominate.
    """

    scale: PipelineModel
    multiple: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], learner: Boosting, level: float
    ) -> "QuantileModel":
        """Fit a model of the ``level`` quantile of ``next_day_return``."""
        scale_model = fit(
            df.withColumn("_root", F.sqrt(F.abs("next_day_return"))),
            features,
            learner,
            "_root",
        )
        standardised_df = (
            cls(scale_model, 1.0)
            .predict(df)
            .selectExpr("next_day_return / predicted_quantile AS units")
        )
        return cls(
            scale_model,
            standardised_df.agg(F.percentile_approx("units", level)).first()[0],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_quantile`` column."""
        magnitude = F.greatest("_scale", F.lit(_MIN_SQRT_VALUE)) ** 2
        scored_df = predict(self.scale, df, "_scale")
        return scored_df.withColumn(
            "predicted_quantile", magnitude * self.multiple
        ).drop("_scale")


def backtest(predictions: DataFrame) -> DataFrame:
    """Summarise VaR breaches per ticker: days when the next-day return fell below the forecast rescaled to one day."""
    daily_limit = F.col(PREDICTION_COL) / ANNUALISATION_FACTOR
    breaches = F.count_if(F.col("next_day_return") < daily_limit)
    return predictions.groupBy("ticker").agg(
        F.count("*").alias("num_days"),
        F.min("next_day_return").alias("worst_return"),
        F.avg(daily_limit).alias("mean_limit"),
        breaches.alias("breaches"),
        (breaches / F.count("*")).alias("breach_rate"),
    )
