"""Stress testing: forecasts for current tickers under historical macro scenarios."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.boosting import predict
from riskloom.operators import panel

# Maps each scenario to a macro column and whether to use the date of its maximum (1) or minimum (-1).
EXTREME_SCENARIOS = {
    "highest_vix": ("vix", 1),
    "lowest_vix": ("vix", -1),
    "lowest_slope": ("yield_curve_slope", -1),
    "highest_dollar": ("dollar_index", 1),
}


def build_scenarios(macro: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
    """Return one row with an array of scenarios: one per given date, named by ISO date, or else ``EXTREME_SCENARIOS``.

    Days with any null value are excluded. Ties between equally extreme days go to the latest date.
    """
    daily_df = macro.dropna().withColumnRenamed(
        "put_call_ratio", "market_put_call_ratio"
    )
    daily_df = panel.clamp_columns(
        daily_df,
        [name for name in panel.MACRO_FEATURES if name in panel.UNBOUNDED_FEATURES],
    )
    if dates is None:
        sort_keys = {
            name: F.struct(F.col(metric) * sign, "date")
            for name, (metric, sign) in EXTREME_SCENARIOS.items()
        }
    else:
        sort_keys = {
            day.isoformat(): F.when(F.col("date") == day, True) for day in dates
        }
    macro_cols = F.col("date").alias("scenario_date"), *panel.MACRO_FEATURES
    scenarios = (
        F.max_by(F.struct(F.lit(name).alias("scenario"), *macro_cols), key)
        for name, key in sort_keys.items()
    )
    return daily_df.agg(F.array_compact(F.array(*scenarios)))


def stress_test(
    model: PipelineModel, features_df: DataFrame, scenarios_df: DataFrame
) -> DataFrame:
    """Compare each prepared row's baseline forecast with its forecast under each scenario's macro features."""
    base_df = (
        predict(model, features_df, "base_var_95")
        .drop(*panel.MACRO_FEATURES)
        .withColumn("scenarios", scenarios_df.scalar())
    )
    return predict(
        model, base_df.select("*", F.inline("scenarios")), "stressed_var_95"
    ).selectExpr(
        *(
            "ticker",
            "scenario",
            "date",
            "volatility_20d",
            "scenario_date",
            "base_var_95",
            "stressed_var_95",
        ),
        "stressed_var_95 - base_var_95 AS var_change",
    )
