"""Aggregate expressions that handle constant and empty groups safely."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import clamp


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values. Exact, unlike comparing the variance with zero."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant (where ``corr`` fails)."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), clamp(coefficient, -1.0, 1.0)
    )


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination (R-squared), or null if ``actual`` is constant."""
    unexplained_ratio = F.try_divide(
        _mean_squared_error(actual, predicted), F.var_pop(actual)
    )
    return F.when(has_multiple_values(actual), 1 - unexplained_ratio)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return F.avg(error * error)


def percentiles(
    value: Column | str, percents: Sequence[int], rank_error: float
) -> list[Column]:
    """Return approximate percentiles ``p05``, ``p50``, ... from a single mergeable sketch, without interpolation."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]
