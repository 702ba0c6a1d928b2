"""Market-wide daily features. Every table in this module has a bounded number of rows per date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import finance
from riskloom.functions.parsing import parse_date, parse_decimal
from riskloom.operators.calendar import pivot_as_of, business_days, join_daily
from riskloom.operators.keyed import (
    first_per_key,
    latest_per_key,
    merge_preferring_history,
)

# Source series IDs mapped to their internal names.
VIX = "^VIX"
CLOSE_SERIES = {VIX: "vix", "UUP": "dollar_fund"}
YIELD_SERIES = {"DGS2": "treasury_2y", "DGS5": "treasury_5y", "DGS10": "treasury_10y"}

# A yield is forward-filled until this many consecutive observations are null.
YIELD_LOOKBACK = 10
DEFAULT_VIX = 18.0

# Field order of the macro history CSV.
HISTORY_NUMERIC_FIELDS = (
    "vix",
    "treasury_2y",
    "treasury_10y",
    "dollar_index",
    "put_call_ratio",
)
HISTORY_FIELDS = ("date", *HISTORY_NUMERIC_FIELDS, "market_regime")


def get_latest_values(observations_df: DataFrame, series_ids: list[str]) -> DataFrame:
    """Return the most recently fetched value for each series and date, parsed as a number or null."""
    filtered_df = observations_df.filter(F.col("series_id").isin(series_ids))
    parsed_df = filtered_df.withColumn("value", parse_decimal(F.col("value")))
    return latest_per_key(parsed_df, ["series_id", "date"], "fetched_at").drop(
        "fetched_at"
    )


def get_series_readings(observations_df: DataFrame) -> DataFrame:
    """Return each series' value on its observation dates. Yields are forward-filled over holidays; closes are not."""
    lookback_window = (
        Window.partitionBy("series").orderBy("date").rowsBetween(1 - YIELD_LOOKBACK, 0)
    )
    series_df = get_latest_values(
        observations_df, [*CLOSE_SERIES, *YIELD_SERIES]
    ).withColumnRenamed("series_id", "series")
    is_yield = F.col("series").isin(*YIELD_SERIES.values())
    value = F.when(
        is_yield, F.last("value", ignorenulls=True).over(lookback_window)
    ).otherwise(F.col("value"))
    return series_df.replace(CLOSE_SERIES | YIELD_SERIES, subset="series").withColumn(
        "value", value
    )


def market_put_call_ratio(market_volumes_df: DataFrame) -> DataFrame:
    """Compute the put/call volume ratio per date. The ratio is null, not 0, when no calls traded."""
    ratio = F.when(
        F.col("calls_volume") > 0, F.col("puts_volume") / F.col("calls_volume")
    )
    return market_volumes_df.select("date", ratio.alias("put_call_ratio"))


def observed_days(observations_df: DataFrame) -> DataFrame:
    """Return the business days from the earliest to the latest observation across all series."""
    return business_days(
        observations_df.selectExpr("min(date) AS first_day", "max(date) AS last_day")
    )


def with_last_observed_day(
    df: DataFrame, observations_df: DataFrame, name: str
) -> DataFrame:
    """Add the latest business day in the observed range on or before each row's ``date``, or null if there is none."""
    min_date, max_date = (
        observations_df.agg(agg_func("date")).scalar() for agg_func in (F.min, F.max)
    )
    capped_df = df.withColumn(
        name, F.when(F.col("date") > max_date, max_date).otherwise(F.col("date"))
    )
    business_day = F.date_sub(name, F.greatest(F.weekday(name) - 4, F.lit(0)))
    return capped_df.withColumn(name, F.when(business_day >= min_date, business_day))


def daily_features(
    dates_df: DataFrame,
    observations_df: DataFrame,
    market_volumes_df: DataFrame | None = None,
) -> DataFrame:
    """Build one row of macro features per date in ``dates_df``, using only data dated on or before it.

    ``market_volumes_df`` holds the market fund's ``puts_volume`` and ``calls_volume`` per date.
    """
    readings_df = get_series_readings(observations_df)
    if market_volumes_df is not None:
        ratios_df = market_put_call_ratio(market_volumes_df)
        readings_df = readings_df.unionByName(
            ratios_df.unpivot("date", "put_call_ratio", "series", "value")
        )
    slope = finance.yield_curve_slope(F.col("treasury_2y"), F.col("treasury_10y"))
    return pivot_as_of(
        dates_df,
        readings_df,
        [*CLOSE_SERIES.values(), *YIELD_SERIES.values(), "put_call_ratio"],
    ).select(
        "date",
        "vix",
        *YIELD_SERIES.values(),
        slope.alias("yield_curve_slope"),
        finance.dollar_index(F.col("dollar_fund")).alias("dollar_index"),
        "put_call_ratio",
        finance.market_regime(F.col("vix"), slope).alias("market_regime"),
    )


def recent_vix(
    observations_df: DataFrame, last_day: date, lookback_days: int
) -> DataFrame:
    """Return the VIX closes in the lookback period, with the period's low and high. Unparseable closes are null."""
    closes_df = get_latest_values(
        observations_df.filter(
            F.datediff(F.lit(last_day), "date").between(0, lookback_days - 1)
        ),
        [VIX],
    )
    return closes_df.selectExpr(
        "date",
        "value AS vix",
        "min(value) OVER () AS period_low",
        "max(value) OVER () AS period_high",
    )


def vix_calendar(
    dates_df: DataFrame, observations_df: DataFrame, default: float = DEFAULT_VIX
) -> DataFrame:
    """Return the VIX close for each date, or ``default`` if it is missing. Values are not forward-filled."""
    closes_df = join_daily(dates_df, get_latest_values(observations_df, [VIX]), "left")
    vix = F.coalesce("value", F.lit(default))
    return closes_df.select(
        "date", vix.alias("vix"), F.isnull("value").alias("is_default")
    )


def parse_history(lines_df: DataFrame) -> DataFrame:
    """Parse an unquoted CSV export, keeping the first well-formed line per date. Unparseable numbers become null."""
    schema = ", ".join(f"{name} string" for name in HISTORY_FIELDS)
    well_formed_df = lines_df.filter(
        F.regexp_count("line_text", F.lit(",")) == len(HISTORY_FIELDS) - 1
    )
    fields_df = well_formed_df.select(
        "line_no", F.inline(F.array(F.from_csv("line_text", schema, {"quote": ""})))
    )
    typed_df = fields_df.withColumns(
        {"date": parse_date(F.col("date"))}
        | {name: parse_decimal(F.col(name)) for name in HISTORY_NUMERIC_FIELDS}
    )
    return first_per_key(typed_df.filter("date IS NOT NULL"), ["date"], "line_no").drop(
        "line_no"
    )


def merge_history(history_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return one encoded macro row per date. A history row replaces the computed row entirely."""
    return merge_preferring_history(
        history_df, features_df.select(*HISTORY_FIELDS), ["date"]
    ).select(
        *("date", "origin", "vix", "treasury_2y", "treasury_10y"),
        finance.yield_curve_slope(F.col("treasury_2y"), F.col("treasury_10y")).alias(
            "yield_curve_slope"
        ),
        *("dollar_index", "put_call_ratio"),
        finance.encode_regime(F.col("market_regime")).alias("market_regime_encoded"),
    )
