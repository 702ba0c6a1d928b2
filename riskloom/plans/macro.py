"""Macro jobs: market volatility, yields, the dollar and the derived market regime."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import macro
from riskloom.operators.calendar import business_days_between
from riskloom.operators.ordering import top_n
from riskloom.plans import layers, silver
from riskloom.settings import DEFAULT_RUN_DATE
from riskloom.sources.history import VIX_HISTORY
from riskloom.sources.schemas import MACRO, MACRO_OBSERVATIONS
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def macro_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None
) -> DataFrame:
    """Upsert the macro features and market regime for one or all business days, and return the table.

    With ``day``, only the market ticker's latest option chain as of that day is aggregated, regardless of its age.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if day:
        return upsert_macro_rows(
            warehouse,
            silver.derive_macro_features_for_days(
                warehouse, business_days_between(spark, day, day)
            ),
        )
    return upsert_macro_rows(
        warehouse,
        silver.derive_macro_features(
            warehouse, layers.load_market_option_features(warehouse)
        ),
    )


def upsert_macro_rows(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Upsert rows into the silver macro table, and log a warning if any changed row has an inverted yield curve."""
    table = warehouse.table(MACRO)
    changed_rows = table.upsert(rows)
    inversion_stats = (
        changed_rows.filter("yield_curve_slope < 0")
        .agg(F.count("*"), F.min("date"), F.max("date"))
        .first()
    )
    if inversion_stats[0]:
        log.warning(
            "The yield curve is inverted on %d days from %s to %s", *inversion_stats
        )
    return table.read()


def latest_macro(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Return the latest macro rows with their market regime."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return top_n(
        silver.load_macro_features(
            warehouse, layers.load_market_option_features(warehouse)
        ),
        [F.desc("date")],
        count,
        "position",
    )


def vix_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 30
) -> DataFrame:
    """Return the latest revision of each VIX close in the last ``days`` days, with the period's minimum and maximum."""
    closes = macro.recent_vix(
        Warehouse(spark, data_dir, out_dir).landed(MACRO_OBSERVATIONS), run_date, days
    )
    log.info(
        "Found %d closes of the volatility index in the %d days up to %s",
        closes.count(),
        days,
        run_date,
    )
    return closes


def backfill_vix_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export five years of business-day VIX closes to CSV, filling missing values with a default."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    business_days = business_days_between(
        spark, run_date - layers.LONG_HISTORY_PERIOD, run_date
    )
    calendar = macro.vix_calendar(business_days, warehouse.landed(MACRO_OBSERVATIONS))
    VIX_HISTORY.export(warehouse, calendar)
    return calendar


def merge_macro_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    macro_csv: str | None = None
) -> DataFrame:
    """Merge the CSV macro history and the computed features into encoded rows per date. History takes precedence.

    Malformed lines are skipped. If there is no history, only the computed rows are returned.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return layers.load_macro_history(
        warehouse, layers.load_market_option_features(warehouse), macro_csv
    )
