"""Load and incrementally update the silver tables.

A job for a single day or a few tickers populates only part of a table. To return complete results regardless of which
jobs have run, the loaders union the stored rows with the missing rows, which are computed on read and not persisted.
"""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.operators import indicators, macro, options, resuming
from riskloom.operators.calendar import collect_epoch_days, filter_as_of_dates
from riskloom.operators.scopes import Scope, FULL_SCOPE, touched_by
from riskloom.session import cached, run_concurrently, materialize
from riskloom.settings import MARKET_TICKER, TICKER_DATE_KEYS
from riskloom.sources import schemas
from riskloom.sources.deliveries import Delivery
from riskloom.sources.warehouse import Warehouse

MARKET_SCOPE = Scope(lambda df: df.filter(F.col("ticker") == MARKET_TICKER))


def load_indicators(warehouse: Warehouse) -> DataFrame:
    """Return the indicators for every stored bar."""
    table = warehouse.table(schemas.INDICATORS)
    bars = warehouse.read(schemas.BARS)
    if not table.exists():
        return indicators.technical_indicators(indicators.clean_bars(bars))
    stored_df = table.read()
    return stored_df.union(
        table.absent(
            resuming.advance(_load_unprocessed_series(warehouse, bars))
        ).select(*stored_df.columns)
    )


def update_indicators(warehouse: Warehouse) -> None:
    """Insert the missing indicators and record a high-water mark for the processed bars.

    After an interrupted run, the same bars are reprocessed. If their state was already saved, they are treated as
    late-arriving and their ticker's history is replayed.
    """
    table = warehouse.table(schemas.INDICATORS)
    bars = warehouse.read(schemas.BARS)
    with cached(
        resuming.advance(_load_unprocessed_series(warehouse, bars))
    ) as indicators_df:
        scope = (
            touched_by(indicators_df, ["ticker"], span="date")
            if table.exists()
            else FULL_SCOPE
        )
        save_states = partial(
            warehouse.table(schemas.INDICATOR_STATES).upsert,
            resuming.extract_states(indicators_df),
        )
        tasks = (
            partial(_get_max_id_and_count, bars),
            partial(table.insert, indicators_df, scope),
            save_states,
        )
        high_water_mark, *_ = run_concurrently(warehouse.spark, tasks)
    if high_water_mark.num_rows:
        coverage_df = warehouse.spark.sql(
            "SELECT :id AS id, :num_rows AS num_rows", high_water_mark.asDict()
        )
        warehouse.table(schemas.INDICATOR_COVERAGE).insert(coverage_df)


def _get_max_id_and_count(bars: DataFrame) -> Row:
    return bars.agg(F.max("id").alias("id"), F.count("*").alias("num_rows")).first()


def _load_unprocessed_series(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Return the bars added since the last completed run, preceded by their tickers' saved states.

    Ingestion assigns increasing ids, so the scan can skip bars that were already processed. The row count, which comes
    from Parquet metadata, detects any bar inserted with a lower id. In that case, or if no run has completed, all bars
    are returned.
    """
    coverage_table = warehouse.table(schemas.INDICATOR_COVERAGE)
    high_water_mark = (
        coverage_table.read().orderBy(F.desc("num_rows")).first()
        if coverage_table.exists()
        else None
    )
    if high_water_mark:
        new_bars = materialize(bars.filter(F.col("id") > high_water_mark.id))
        if high_water_mark.num_rows + new_bars.count() == bars.count():
            states_df = warehouse.table(schemas.INDICATOR_STATES).read(
                touched_by(new_bars, ["ticker"])
            )
            clean_bars = indicators.clean_bars
            return resuming.build_resumed_series(
                clean_bars(new_bars), states_df, lambda scope: scope(clean_bars(bars))
            )
    return indicators.clean_bars(bars)


def get_new_chain_files(warehouse: Warehouse) -> Delivery:
    """Return the option chain files not yet applied to the options table."""
    return Delivery.pending(warehouse, schemas.OPTION_CHAINS, schemas.OPTIONS.name)


def load_option_features(
    warehouse: Warehouse, tickers: Scope = FULL_SCOPE
) -> DataFrame:
    """Return option features for every day with a chain, plus any other stored rows. Processed files are skipped."""
    table = warehouse.table(schemas.OPTIONS)
    chains = tickers(warehouse.landed(schemas.OPTION_CHAINS, optional=True))
    if not table.exists():
        return options.daily_features(chains).drop("fetched_at")
    if not (delivery := get_new_chain_files(warehouse)):
        return table.read(tickers)
    changed_df = materialize(
        _compute_changed_option_features(warehouse, tickers(delivery.rows())).drop(
            "fetched_at"
        )
    )
    return (
        table.read(tickers)
        .join(changed_df, TICKER_DATE_KEYS, "left_anti")
        .unionByName(changed_df)
    )


def update_option_features(warehouse: Warehouse) -> None:
    """Apply new chain files to the options table and mark them as processed so that later runs skip them."""
    if delivery := get_new_chain_files(warehouse):
        upsert_option_features(
            warehouse, _compute_changed_option_features(warehouse, delivery.rows())
        )
        delivery.acknowledge()


def upsert_option_features(warehouse: Warehouse, features: DataFrame) -> None:
    """Upsert the given feature rows into the options table."""
    table = warehouse.table(schemas.TIMED_OPTIONS)
    if table.exists():
        with cached(features):
            table.upsert(features, touched_by(features, ["ticker"], span="date"))
    else:
        table.upsert(features)


def _compute_changed_option_features(
    warehouse: Warehouse, new_chains: DataFrame
) -> DataFrame:
    """Compute the rows to insert or update in the options table for newly landed contracts.

    A snapshot older than the one stored for its day is ignored, and a newer one is fully contained in the new files.
    Earlier files are rescanned for a day only if more rows of the stored snapshot arrive or the fetch time is unknown.
    """
    table = warehouse.table(schemas.TIMED_OPTIONS)
    if not table.exists():
        return options.daily_features(new_chains)
    incoming_df = materialize(options.daily_features(new_chains))
    stored_df = table.read(touched_by(incoming_df, ["ticker"], span="date"))
    joined_df = incoming_df.join(
        stored_df.select(*TICKER_DATE_KEYS, F.struct("fetched_at").alias("stored")),
        TICKER_DATE_KEYS,
        "left",
    )
    newer_df = joined_df.filter(
        "stored IS NULL OR fetched_at > stored.fetched_at"
    ).drop("stored")
    keys_to_recompute = materialize(
        joined_df.filter(
            "stored IS NOT NULL AND (fetched_at = stored.fetched_at) IS NOT FALSE"
        )[TICKER_DATE_KEYS]
    )
    if keys_to_recompute.isEmpty():
        return newer_df
    return newer_df.unionByName(
        _compute_option_features_for_days(
            keys_to_recompute, warehouse.landed(schemas.OPTION_CHAINS)
        )
    )


def compute_missing_option_features(warehouse: Warehouse) -> DataFrame:
    """Compute features for days that have a chain but no stored row. Such days can only occur in unprocessed files."""
    new_chains = get_new_chain_files(warehouse).rows()
    missing_keys = materialize(
        warehouse.table(schemas.OPTIONS).absent(
            new_chains.select(*TICKER_DATE_KEYS).distinct()
        )
    )
    return _compute_option_features_for_days(missing_keys, new_chains)


def _compute_option_features_for_days(
    keys_df: DataFrame, chains: DataFrame
) -> DataFrame:
    return options.daily_features(
        touched_by(keys_df, TICKER_DATE_KEYS, span="date")(chains)
    ).join(keys_df, TICKER_DATE_KEYS, "left_semi")


def load_macro_features(
    warehouse: Warehouse, market_options: DataFrame | None = None
) -> DataFrame:
    """Return macro features for every observed day. ``market_options`` is only needed for the put/call ratio."""
    table = warehouse.table(schemas.MACRO)
    dates_df = macro.observed_days(
        warehouse.landed(schemas.MACRO_OBSERVATIONS, optional=True)
    )
    if table.exists() and table.absent(dates_df).isEmpty():
        return table.read()
    return table.read().unionByName(
        table.absent(derive_macro_features(warehouse, market_options))
    )


def load_macro_features_for_days(
    warehouse: Warehouse, dates_df: DataFrame
) -> DataFrame:
    """Return macro features for the given business days, which must be distinct."""
    table = warehouse.table(schemas.MACRO)
    return (
        table.read()
        .join(dates_df, "date", "left_semi")
        .unionByName(derive_macro_features_for_days(warehouse, table.absent(dates_df)))
    )


def derive_macro_features(
    warehouse: Warehouse, market_options: DataFrame | None
) -> DataFrame:
    """Compute macro features for every day in the landed observations. A missing source yields nulls."""
    observations = warehouse.landed(schemas.MACRO_OBSERVATIONS, optional=True)
    return macro.daily_features(
        macro.observed_days(observations), observations, market_options
    )


def derive_macro_features_for_days(
    warehouse: Warehouse, dates_df: DataFrame
) -> DataFrame:
    """Compute macro features for the given days, aggregating the market's chains only for each day's as-of date."""
    chains = MARKET_SCOPE(warehouse.landed(schemas.OPTION_CHAINS, optional=True))
    market_options = options.daily_features(
        filter_as_of_dates(chains, collect_epoch_days(dates_df))
    )
    return macro.daily_features(
        dates_df,
        warehouse.landed(schemas.MACRO_OBSERVATIONS, optional=True),
        market_options,
    )
