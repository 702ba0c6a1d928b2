"""Data profiling for feature tables. Each function scans its input once, regardless of the number of features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import correlation, percentiles, has_multiple_values
from riskloom.operators.ordering import top_n

SUSPICIOUS_STDDEV_THRESHOLD = 100
LEAKAGE_CORRELATION_THRESHOLD = 0.99


def _unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(keep), list(columns), "feature_name", "value")


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing and infinite counts, and the min, max, mean and variance of non-missing values."""
    unpivoted = _unpivot_features(df, columns).selectExpr(
        "feature_name", "nanvl(double(value), NULL) AS value"
    )
    return unpivoted.groupBy("feature_name").agg(
        F.count("*").alias("num_rows"),
        F.count_if(F.isnull("value")).alias("nan_count"),
        F.count_if(F.abs("value") == float("inf")).alias("inf_count"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.avg("value").alias("mean"),
        F.nanvl(F.var_samp("value"), F.lit(None)).alias("variance"),
    )


def profile_matrix(matrix: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Profile a training matrix in one row: shape, NaN/inf counts, ranges, label stats and poorly scaled features."""
    is_label = F.col("feature_name") == label

    def label_stat(name: str) -> Column:
        return F.max(F.when(is_label, F.col(name)))

    def feature_stat(name: str) -> Column:
        return F.when(~is_label, F.col(name))

    suspicious_feature = F.when(
        F.sqrt("variance") > SUSPICIOUS_STDDEV_THRESHOLD, feature_stat("feature_name")
    )
    return column_statistics(matrix, [*features, label]).agg(
        F.zeroifnull(label_stat("num_rows")).alias("num_rows"),
        F.lit(len(features)).alias("num_features"),
        F.zeroifnull(F.sum(feature_stat("nan_count"))).alias("nan_count"),
        F.zeroifnull(F.sum(feature_stat("inf_count"))).alias("inf_count"),
        F.min(feature_stat("least")).alias("feature_min"),
        F.max(feature_stat("greatest")).alias("feature_max"),
        F.zeroifnull(label_stat("nan_count")).alias("label_nan_count"),
        F.zeroifnull(label_stat("inf_count")).alias("label_inf_count"),
        label_stat("least").alias("label_min"),
        label_stat("greatest").alias("label_max"),
        label_stat("mean").alias("label_mean"),
        F.sqrt(label_stat("variance")).alias("label_std"),
        F.sort_array(F.collect_list(suspicious_feature)).alias("suspicious_features"),
    )


def top_variance(matrix: DataFrame, features: Sequence[str], n: int = 10) -> DataFrame:
    """Return the ``n`` features with the highest sample variance."""
    variances = (
        column_statistics(matrix, features).select("feature_name", "variance").dropna()
    )
    ranked = top_n(variances, [F.desc("variance"), "feature_name"], n, "rank")
    return ranked.select("feature_name", "variance", "rank")


def label_correlations(
    matrix: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's correlation with the label, flagging constant features and target leakage."""
    correlations = (
        _unpivot_features(matrix, features, keep=[label])
        .groupBy("feature_name")
        .agg(
            (~has_multiple_values("value")).alias("is_constant"),
            correlation("value", label).alias("correlation"),
        )
    )
    return correlations.withColumn(
        "leaks",
        F.coalesce(F.abs("correlation") > LEAKAGE_CORRELATION_THRESHOLD, F.lit(False)),
    )


def monthly_coverage(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the null rows and the tickers with at least one value, per month and feature.

    Pre-aggregating by ticker turns the distinct count into a plain sum over a table a twentieth of the size.
    """
    ticker_months = panel.groupBy(
        "ticker", F.trunc("date", "month").alias("month_start")
    ).agg(F.count("*").alias("days"), *(F.count(name).alias(name) for name in features))
    non_null_counts = _unpivot_features(
        ticker_months, features, keep=["month_start", "days"]
    )
    return non_null_counts.groupBy("month_start", "feature_name").agg(
        F.sum("days").alias("num_rows"),
        (F.sum("days") - F.sum("value")).alias("missing_rows"),
        F.count_if(F.col("value") > 0).alias("tickers_covered"),
    )


def compute_drift(panel: DataFrame, features: Sequence[str], since: date) -> DataFrame:
    """Compute each feature's mean shift from ``since`` onwards, in standard deviations of the earlier period."""
    past, recent = (
        F.when(condition, F.col("value"))
        for condition in (F.col("date") < since, F.col("date") >= since)
    )
    return (
        _unpivot_features(panel, features, keep=["date"])
        .groupBy("feature_name")
        .agg(
            F.avg(past).alias("past_mean"),
            F.avg(recent).alias("recent_mean"),
            F.when(
                has_multiple_values(past),
                F.try_divide(F.avg(recent) - F.avg(past), F.stddev_samp(past)),
            ).alias("shift"),
            ((F.min(recent) < F.min(past)) | (F.max(recent) > F.max(past))).alias(
                "leaves_past_range"
            ),
        )
    )


def feature_quantiles(
    panel: DataFrame, features: Sequence[str], bound: float, rank_error: float = 0.0005
) -> DataFrame:
    """Compute each feature's 1st, 50th and 99th percentiles and count its values outside ``[-bound, bound]``."""
    return (
        _unpivot_features(panel, features)
        .groupBy("feature_name")
        .agg(
            F.count("value").alias("num_values"),
            F.count_if(F.abs("value") > bound).alias("outside_clamp"),
            *percentiles("value", (1, 50, 99), rank_error),
        )
    )
