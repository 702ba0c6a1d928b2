"""Option chain metrics. Daily metrics use the latest snapshot of each day.

Chains are the largest table and can be heavily skewed by ticker and date. They are filtered to the relevant
contracts with ``all_latest_per_key``, which handles that skew, and aggregated before any further processing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import finance
from riskloom.functions.aggregates import percentiles
from riskloom.functions.numeric import finite
from riskloom.operators.keyed import all_latest_per_key, deduplicate_rows
from riskloom.operators.ordering import with_row_number
from riskloom.operators.recurrences import TOLERANCE
from riskloom.settings import TICKER_DATE_KEYS

EXPIRY_KEYS = [*TICKER_DATE_KEYS, "fetched_at", "expiration"]
CONTRACT_KEYS = [*EXPIRY_KEYS, "side", "strike"]


def latest_snapshot(
    chains: DataFrame, daily_lookup: DataFrame | None = None
) -> DataFrame:
    """Return the distinct contracts in the latest snapshot per ticker and date, joined to ``daily_lookup`` if given."""
    return all_latest_per_key(
        chains, TICKER_DATE_KEYS, "fetched_at", lookup=daily_lookup
    )


def nearest_expiry(chains: DataFrame) -> DataFrame:
    """Return the contracts with the earliest expiration in the latest snapshot."""
    return all_latest_per_key(
        chains, TICKER_DATE_KEYS, "fetched_at", -F.unix_date("expiration")
    )


def _select_quotes(chains: DataFrame, *columns: str) -> DataFrame:
    """Select the contract keys, the given columns, and the finite implied volatility as ``iv``."""
    return chains.select(
        *CONTRACT_KEYS, *columns, finite("implied_volatility").alias("iv")
    )


def _value_for_side(side: str, value: Column) -> Column:
    return F.when(F.col("side") == side, value)


def _sum_for_side(side: str, value: Column) -> Column:
    return F.coalesce(F.sum(_value_for_side(side, value)), F.lit(0))


def expiry_totals(quotes: DataFrame) -> DataFrame:
    """Aggregate the volume and implied volatility of deduplicated quotes per snapshot and expiration.

    ``put_iv`` and ``call_iv`` are unweighted means: 0 if the side has no contracts, and null if none of its
    contracts has a valid implied volatility.
    """
    volume, iv = F.col("volume"), F.col("iv")

    def mean_iv(side: str) -> Column:
        return F.when(
            F.bool_or(F.col("side") == side), F.avg(_value_for_side(side, iv))
        ).otherwise(0.0)

    totals = quotes.groupBy(*EXPIRY_KEYS).agg(
        _sum_for_side("put", volume).alias("puts_volume"),
        _sum_for_side("call", volume).alias("calls_volume"),
        mean_iv("put").alias("put_iv"),
        mean_iv("call").alias("call_iv"),
        (_sum_for_side("call", volume * iv) - _sum_for_side("put", volume * iv)).alias(
            "net_weighted_volume"
        ),
    )
    ratio = F.coalesce(F.try_divide("puts_volume", "calls_volume"), F.lit(0.0))
    return totals.withColumns(
        {"put_call_ratio": ratio, "put_skew": F.col("put_iv") - F.col("call_iv")}
    )


def daily_features(chains: DataFrame) -> DataFrame:
    """Compute volume, skew, IV rank and gamma signals per ticker and date from the nearest expiry.

    ``gamma_exposure`` is a proxy (volume-weighted implied volatility of calls minus puts), not a Greek.
    """
    volume = F.col("puts_volume") + F.col("calls_volume")
    exposure = F.when(volume > 0, F.col("net_weighted_volume") / volume).otherwise(0.0)
    iv_rank = finance.iv_rank(F.col("call_iv"))
    return expiry_totals(nearest_expiry(_select_quotes(chains, "volume"))).select(
        *TICKER_DATE_KEYS,
        exposure.alias("gamma_exposure"),
        finance.gamma_level(exposure).alias("gamma_level"),
        iv_rank.alias("iv_rank"),
        iv_rank.alias("iv_percentile"),
        "puts_volume",
        "calls_volume",
        "put_call_ratio",
        "put_skew",
        finance.gamma_signal(exposure, F.col("put_call_ratio")).alias("gamma_signal"),
        "fetched_at",
    )


def gamma_summary(features: DataFrame) -> DataFrame:
    """Round the daily features for display and number the rows by date descending, then ticker."""
    rounded = features.select(
        *TICKER_DATE_KEYS,
        "gamma_level",
        F.round("gamma_exposure", 3).alias("gamma_exp"),
        F.round("iv_rank", 1).alias("iv"),
        F.round("put_call_ratio", 2).alias("pc_ratio"),
        "gamma_signal",
    )
    return with_row_number(rounded, [F.desc("date"), "ticker"])


def term_structure(chains: DataFrame) -> DataFrame:
    """Compute volumes and skew for every expiration in each day's latest snapshot."""
    return expiry_totals(latest_snapshot(_select_quotes(chains, "volume"))).select(
        *TICKER_DATE_KEYS,
        "expiration",
        F.row_number()
        .over(Window.partitionBy(*TICKER_DATE_KEYS).orderBy("expiration"))
        .alias("expiry_no"),
        F.datediff("expiration", "date").alias("days_to_expiry"),
        *(
            "puts_volume",
            "calls_volume",
            "put_call_ratio",
            "put_iv",
            "call_iv",
            "put_skew",
        ),
    )


def trailing_iv_rank(chains: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compute the rank and percentile of nearest-expiry call IV over each ticker's trailing ``lookback_days``."""
    calls = nearest_expiry(_select_quotes(chains)).filter(
        "side = 'call' AND iv IS NOT NULL"
    )
    daily_iv = calls.groupBy(*TICKER_DATE_KEYS).agg(F.avg("iv").alias("call_iv"))
    window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - lookback_days, 0)
    )
    with_history = daily_iv.withColumn("_seen", F.collect_list("call_iv").over(window))
    current_iv = F.col("call_iv")
    low = F.array_min("_seen")
    high = F.array_max("_seen")
    num_lower = F.size(
        F.filter("_seen", lambda past_iv: current_iv - past_iv > TOLERANCE)
    )
    return with_history.select(
        *TICKER_DATE_KEYS,
        "call_iv",
        F.size("_seen").alias("num_days"),
        low.alias("iv_low"),
        high.alias("iv_high"),
        F.try_divide((current_iv - low) * 100, high - low).alias("iv_rank"),
        (num_lower * 100 / F.size("_seen")).alias("iv_percentile"),
    )


def greek_exposure(chains: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute daily gamma exposure to a 1% move from option gamma and open interest across all expirations."""
    spot_prices = bars.filter("close > 0").select(
        *TICKER_DATE_KEYS, F.col("close").alias("spot")
    )
    spot = F.col("spot")
    days_to_expiry = F.datediff("expiration", "date")
    is_valid = (
        F.col("side").isin("call", "put")
        & (days_to_expiry >= 0)
        & (finite("strike") > 0)
        & (F.col("iv") > 0)
    )
    contracts = latest_snapshot(
        _select_quotes(chains, "open_interest"), spot_prices
    ).filter(is_valid)

    gamma = finance.option_gamma(spot, F.col("strike"), F.col("iv"), days_to_expiry)
    exposures = contracts.withColumn(
        "exposure", gamma * F.col("open_interest") * spot * spot
    )
    totals = exposures.groupBy(*TICKER_DATE_KEYS).agg(
        F.count("*").alias("num_contracts"),
        _sum_for_side("call", F.col("exposure")).alias("call_exposure"),
        _sum_for_side("put", F.col("exposure")).alias("put_exposure"),
    )
    return totals.withColumn(
        "net_exposure", F.col("call_exposure") - F.col("put_exposure")
    )


def iv_range(chains: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute IV quantiles per ticker and side, and count the quotes outside the fixed IV rank range."""
    quotes = deduplicate_rows(
        _select_quotes(chains).filter("iv IS NOT NULL"), ["ticker", "side"]
    )
    return quotes.groupBy("ticker", "side").agg(
        F.count("*").alias("num_quotes"),
        F.count_if(~F.col("iv").between(finance.IV_LOW, finance.IV_HIGH)).alias(
            "outside_range"
        ),
        *percentiles("iv", (5, 50, 95), rank_error),
    )
