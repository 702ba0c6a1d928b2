"""Jobs that build and profile the feature panel and the training set."""

import logging
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import panel, profiles
from riskloom.operators.panel import FEATURES, LABEL, feature_names
from riskloom.operators.risk import daily_returns
from riskloom.plans import layers, silver
from riskloom.plans.prices import backfill_five_years
from riskloom.session import materialize
from riskloom.settings import DEFAULT_RUN_DATE, TICKER_DATE_KEYS
from riskloom.sources.history import LONG_PRICE_HISTORY, load_dataset, save_dataset
from riskloom.sources.schemas import PRICE_DOWNLOADS
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The legacy matrix is saved to a separate directory so that no model is trained on it by accident.
TRAINING_SET = "training_set"
LEGACY_TRAINING_SET = "training_set_legacy"


def feature_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Join technical, sentiment, macro and option features into one row per ticker and date, without imputation."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return panel.feature_panel(
        layers.load_merged_bars(warehouse, run_date),
        layers.load_feature_context(warehouse),
    )


def merge_technical_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    price_csv: str | None = None,
) -> DataFrame:
    """Merge the CSV price history with the stored indicators, preferring the history where dates overlap.

    If ``price_csv`` is omitted, the warehouse's price history is used, and backfilled first if needed. If there is
    no history, only the stored indicators are used.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if (
        not price_csv
        and not LONG_PRICE_HISTORY.is_whole(warehouse)
        and warehouse.has_landed(PRICE_DOWNLOADS)
    ):
        backfill_five_years(spark, data_dir, warehouse.out_dir, run_date=run_date)
    return layers.load_technical_history(warehouse, run_date, price_csv)


def training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    price_csv: str | None = None,
    macro_csv: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Build the labelled training matrix, overwrite any saved copy, and read it back.

    ``price_csv`` and ``macro_csv`` are paths to history files; if one is missing, only the stored tables are used for
    that source. ``legacy`` applies the rules of ``training_set_compatible``. In a persistent warehouse, new option
    chain files are first loaded into the options table so that each is aggregated only once.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if out_dir:
        silver.update_option_features(warehouse)
    load_args = warehouse, run_date, price_csv, macro_csv
    if legacy:
        return save_training_set(
            warehouse, layers.load_legacy_matrix(*load_args), LEGACY_TRAINING_SET
        )
    return save_training_set(
        warehouse, panel.build_training_matrix(layers.load_prepared_panel(*load_args))
    )


def training_set_compatible(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the legacy training matrix, which fills nulls across tickers, clamps all features and has target leakage."""
    return training_set(spark, data_dir, out_dir, run_date=run_date, legacy=True)


def training_data_diagnostic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    with_variances: bool = False,
) -> DataFrame:
    """Profile the saved training set: shape, missing and infinite values, ranges and suspicious features."""
    matrix = get_or_create_training_set(Warehouse(spark, data_dir, out_dir), run_date)
    feature_cols = feature_names(matrix)
    log.info(
        "Feature columns by type: %s",
        dict(Counter(dtype for name, dtype in matrix.dtypes if name in feature_cols)),
    )
    if with_variances:
        for row in profiles.top_variance(matrix, feature_cols).collect():
            log.info("Variance %d: %s, %g", row.rank, row.feature_name, row.variance)
    return profiles.profile_matrix(matrix, feature_cols, LABEL)


def top_variance_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    count: int = 10,
) -> DataFrame:
    """List the training features with the highest variance, to identify poorly scaled inputs."""
    matrix = get_training_set(Warehouse(spark, data_dir, out_dir), run_date)
    return profiles.top_variance(matrix, feature_names(matrix), count)


def label_leak_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Correlate each feature of the legacy matrix with the label, to detect target leakage and constant features."""
    matrix = layers.load_legacy_matrix(Warehouse(spark, data_dir, out_dir), run_date)
    return profiles.label_correlations(matrix, feature_names(matrix), LABEL)


def feature_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Measure each feature's monthly non-null coverage before imputation."""
    return profiles.monthly_coverage(
        feature_panel(spark, data_dir, out_dir, run_date=run_date), FEATURES
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 90,
) -> DataFrame:
    """Report recent feature drift from the historical distribution, beyond which tree models can't extrapolate."""
    raw_panel = feature_panel(spark, data_dir, out_dir, run_date=run_date)
    return profiles.compute_drift(raw_panel, FEATURES, run_date - timedelta(days=days))


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Estimate each feature's tail quantiles and median, to choose clamp bounds that don't make it constant."""
    raw_panel = feature_panel(spark, data_dir, out_dir, run_date=run_date)
    return profiles.feature_quantiles(raw_panel, FEATURES, panel.CLAMP_BOUND)


def save_training_set(
    warehouse: Warehouse, matrix: DataFrame, name: str = TRAINING_SET
) -> DataFrame:
    """Overwrite the saved training set and log summary statistics. Its column order defines the feature order."""
    observation = Observation()
    metrics = (F.count(LABEL), F.avg(LABEL), F.stddev_samp(LABEL))
    saved = save_dataset(matrix.observe(observation, *metrics), warehouse.path(name))
    summary = len(feature_names(saved)), *observation.get.values()
    log.info("Saved %d features of %d rows; label mean %s, deviation %s", *summary)
    return saved


def get_training_set(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the saved training set, or a lazily evaluated one if none is saved. Intended for single-pass use."""
    saved = load_dataset(warehouse.spark, warehouse.path(TRAINING_SET))
    return (
        panel.build_training_matrix(layers.load_prepared_panel(warehouse, run_date))
        if saved is None
        else saved
    )


def training_labels(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the training set's key and label columns, derived from prices alone if no training set is saved."""
    labelled = load_dataset(warehouse.spark, warehouse.path(TRAINING_SET))
    if labelled is None:
        labelled = panel.fill_and_label(
            daily_returns(layers.load_merged_bars(warehouse, run_date))
        ).dropna(subset=LABEL)
    return labelled.select(*TICKER_DATE_KEYS, LABEL)


def get_or_create_training_set(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the saved training set, building and saving it first if needed. Intended for multi-pass use."""
    saved = load_dataset(warehouse.spark, warehouse.path(TRAINING_SET))
    return (
        save_training_set(warehouse, get_training_set(warehouse, run_date))
        if saved is None
        else saved
    )


def share_panel_with_training(
    warehouse: Warehouse, prepared_panel: DataFrame
) -> DataFrame:
    """Return the prepared panel for a job that also trains a model.

    If no training set is saved, materialize the panel and save one from it, so the panel is computed only once.
    """
    if load_dataset(warehouse.spark, warehouse.path(TRAINING_SET)) is None:
        prepared_panel = materialize(prepared_panel)
        save_training_set(warehouse, panel.build_training_matrix(prepared_panel))
    return prepared_panel
