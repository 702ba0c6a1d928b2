"""Options jobs: silver option features and option chain analytics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import options
from riskloom.plans import layers, silver
from riskloom.sources.schemas import OPTION_CHAINS, OPTIONS
from riskloom.sources.warehouse import Warehouse


def options_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert volume, skew, IV rank and gamma signals, and return the table.

    By default, only chain files added since the last run are aggregated. With ``day`` or ``tickers``, the matching
    rows are recomputed from all files and other rows are left unchanged.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    chains = warehouse.landed(OPTION_CHAINS)
    if day is not None:
        chains = chains.filter(F.col("date") == day)
    if tickers is not None:
        chains = chains.filter(F.col("ticker").isin(*tickers))
    if day is None and tickers is None:
        silver.update_option_features(warehouse)
    else:
        silver.upsert_option_features(warehouse, options.daily_features(chains))
    return warehouse.table(OPTIONS).read()


def nearest_expiry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the contracts used for each day's option features: the nearest expiration in the latest snapshot."""
    return options.nearest_expiry(
        Warehouse(spark, data_dir, out_dir).landed(OPTION_CHAINS)
    )


def gamma_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each ticker's daily gamma level, IV rank, put/call ratio and signal, newest first."""
    return options.gamma_summary(
        silver.load_option_features(Warehouse(spark, data_dir, out_dir))
    )


def options_term_structure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute volume and skew metrics for every expiration, not just the nearest."""
    return options.term_structure(
        Warehouse(spark, data_dir, out_dir).landed(OPTION_CHAINS)
    )


def iv_rank_52_weeks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily IV rank against each ticker's trailing 52-week range instead of a fixed range."""
    return options.trailing_iv_rank(
        Warehouse(spark, data_dir, out_dir).landed(OPTION_CHAINS)
    )


def greek_gamma_exposure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute net gamma exposure from Greeks and open interest instead of the volume proxy."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return options.greek_exposure(
        warehouse.landed(OPTION_CHAINS), layers.load_bars(warehouse)
    )


def approx_iv_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each ticker's typical implied volatility range, to validate the fixed range used for IV rank."""
    return options.iv_range(Warehouse(spark, data_dir, out_dir).landed(OPTION_CHAINS))
