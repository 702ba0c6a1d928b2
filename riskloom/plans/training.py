"""Jobs to train, register, apply and validate the value-at-risk model.

Jobs that depend on the training set or a registered model create it first if it is missing from the warehouse.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import boosting, stress, tails, validation
from riskloom.models.boosting import PREDICTION_COL, Boosting, TrainTestSplit
from riskloom.models.registry import IN_SERVICE, REJECTED, Registry
from riskloom.operators import panel
from riskloom.operators.keyed import repartition_for_compute
from riskloom.operators.panel import FEATURES, LABEL, TECHNICAL_FEATURES, feature_names
from riskloom.plans import layers
from riskloom.plans.features import (
    get_or_create_training_set,
    share_panel_with_training,
    training_labels,
    get_training_set,
)
from riskloom.session import run_concurrently, materialize
from riskloom.settings import DEFAULT_RUN_DATE, SEED, TICKER_DATE_KEYS
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_MODEL_VERSION = "v1.0"

PRODUCTION_PARAMS = Boosting()
# For experiments that fit many models. A large minimum leaf size keeps trees from overfitting to rare outlier labels.
EXPERIMENT_PARAMS = Boosting(
    trees=20,
    depth=3,
    learning_rate=0.1,
    row_share=1.0,
    feature_share=1.0,
    min_leaf_rows=100,
)
# For the learning curve, which is meant to show how easily unregularized trees overfit small samples.
UNREGULARIZED_PARAMS = Boosting(
    trees=50, learning_rate=0.3, row_share=1.0, feature_share=1.0, min_leaf_rows=1
)

FEATURE_SETS = {
    "technical": TECHNICAL_FEATURES,
    "technical_sentiment": (*TECHNICAL_FEATURES, *panel.SENTIMENT_FEATURES),
    "technical_macro": (*TECHNICAL_FEATURES, *panel.MACRO_FEATURES),
    "technical_options": (*TECHNICAL_FEATURES, *panel.OPTION_FEATURES),
    "all": FEATURES,
}


@dataclass(frozen=True)
class Release:
    """A model release to register: its version, feature set name and recorded training date."""

    version: str
    feature_set: str
    training_date: date

    @classmethod
    def parse(cls, text: str) -> "Release":
        """Parse a ``VERSION:FEATURE_SET:DATE`` string."""
        version, feature_set, day = text.split(":")
        return cls(version, feature_set, date.fromisoformat(day))


# Default release history: a technical-only model, a retrained model that reuses its version, and the next version.
INITIAL_RELEASES = (
    Release("v1.0", "technical", date(2025, 6, 26)),
    Release("v1.0", "all", date(2025, 6, 27)),
    Release("v1.1", "all", date(2025, 6, 30)),
)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    test_share: float = 0.2,
    seed: int = SEED,
    cutoff: date | None = None,
) -> DataFrame:
    """Split the training set into train and test rows, either by a seeded random split or at a cutoff date."""
    return TrainTestSplit(test_share, seed, cutoff).of(
        training_labels(Warehouse(spark, data_dir, out_dir), run_date)
    )


def training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str = DEFAULT_MODEL_VERSION,
    run_date: date = DEFAULT_RUN_DATE,
    trees: int = PRODUCTION_PARAMS.trees,
    test_share: float = 0.2,
    seed: int = SEED,
    cutoff: date | None = None,
) -> DataFrame:
    """Fit, evaluate, save and register the model, and return its metadata. An existing version is not overwritten.

    Rows are split in the same way as in ``train_test_split``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return ensure_model(
        warehouse, version, run_date, trees, TrainTestSplit(test_share, seed, cutoff)
    ).metadata(version)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str = "v1.1",
    run_date: date = DEFAULT_RUN_DATE,
    trees: int = PRODUCTION_PARAMS.trees,
    test_share: float | None = None,
    seed: int = SEED,
    cutoff: date | None = None,
) -> DataFrame:
    """Train a challenger, promote it only if it beats the active model on rows unseen by both, and list all versions.

    The test set is the rows from ``cutoff`` onward (the current quarter by default), or else a random ``test_share``.
    If there is no active version, an initial one is trained on data before the previous quarter. Nothing is registered
    if the train or test set is empty.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    params = replace(PRODUCTION_PARAMS, trees=trees)
    split = (
        TrainTestSplit(cutoff=cutoff or quarter_start(run_date))
        if test_share is None
        else TrainTestSplit(test_share, seed, cutoff)
    )
    training_df = get_or_create_training_set(warehouse, run_date)
    registry = Registry(warehouse)
    split_df = split.of(training_df)
    features = feature_names(training_df)

    def evaluate_challenger(challenger: PipelineModel) -> str:
        champion_version = registry.in_use()
        holdout_df = split_df.filter(
            split.is_test() & registry.is_unseen(champion_version)
        )
        models = challenger, registry.load(champion_version)
        challenger_rmse, champion_rmse = (
            boosting.regression_metrics(boosting.predict(model, holdout_df))
            .first()
            .rmse
            for model in models
        )
        log.info(
            "On rows that neither has seen, %s has an rmse of %s and %s of %s",
            version,
            challenger_rmse,
            champion_version,
            champion_rmse,
        )
        return (
            IN_SERVICE
            if challenger_rmse is not None and challenger_rmse < champion_rmse
            else REJECTED
        )

    def has_train_and_test_rows(df: DataFrame) -> bool:
        return df.select("split").distinct().count() == 2

    if not registry.in_use():
        initial_split = TrainTestSplit(
            cutoff=quarter_start(split.cutoff or run_date, 1)
        )
        initial_df = initial_split.of(
            training_df.filter(~initial_split.is_test() | split.is_test())
        )
        if has_train_and_test_rows(initial_df):
            registry.register(
                DEFAULT_MODEL_VERSION,
                run_date,
                initial_df,
                features,
                params,
                initial_split,
            )
    if registry.in_use() and has_train_and_test_rows(split_df):
        registry.register(
            version, run_date, split_df, features, params, split, evaluate_challenger
        )

    output_cols = (
        "model_version",
        "cutoff_date",
        "train_rows",
        "test_rows",
        "baseline_rmse",
        "rmse",
        "mape AS mae",
        "status",
    )
    return (
        registry.cards()
        .selectExpr(*output_cols)
        .withColumn("in_use", F.col("model_version") == registry.in_use())
    )


def predict_var(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Score every row of the training set with a saved model (the active version by default)."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    registry, version = _resolve_model_version(warehouse, version, run_date)
    split_col = (
        F.when(registry.is_unseen(version), "test").otherwise("train").alias("split")
    )
    predictions_df = boosting.predict(
        registry.load(version), get_or_create_training_set(warehouse, run_date)
    )
    return predictions_df.select(*TICKER_DATE_KEYS, LABEL, split_col, PREDICTION_COL)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the top twenty features by split count for a saved model (the active version by default)."""
    registry, version = _resolve_model_version(
        Warehouse(spark, data_dir, out_dir), version, run_date
    )
    return registry.importances(version)


def explain_var_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    features_path: str | None = None,
) -> DataFrame:
    """Explain each ticker's current risk forecast by attributing it to the features with Shapley values.

    If ``features_path`` is given, the prepared rows in that Parquet table (e.g. a training set) are explained instead.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if features_path:
        registry, version = _resolve_model_version(warehouse, version, run_date)
        features_df = spark.read.parquet(features_path)
    else:
        features_df = _get_latest_feature_rows(
            warehouse, version, layers.load_prepared_panel(warehouse, run_date)
        )
        registry, version = _resolve_model_version(warehouse, version, run_date)
    output_cols = (
        "ticker",
        "feature_name",
        "date",
        "feature_value",
        "contribution",
        "base_value",
        PREDICTION_COL,
    )
    return registry.explain(
        version, repartition_for_compute(features_df, TICKER_DATE_KEYS)
    ).select(*output_cols)


def macro_stress_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    scenario_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Forecast each ticker's risk under the macro conditions of the scenario dates (by default the most extreme days)."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    context = layers.load_feature_context(warehouse)
    latest_df = _get_latest_feature_rows(
        warehouse,
        version,
        panel.build_prepared_panel(
            layers.load_merged_bars(warehouse, run_date), context
        ),
    )
    registry, version = _resolve_model_version(warehouse, version, run_date)
    return stress.stress_test(
        registry.load(version),
        latest_df,
        stress.build_scenarios(context.macro, scenario_dates or None),
    )


def model_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    releases: Sequence[Release] = INITIAL_RELEASES,
) -> DataFrame:
    """Train and register releases in order, each given as VERSION:FEATURE_SET:DATE, and list the registry.

    A release whose version already exists is skipped. All releases share the same training examples, prepared once.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    split_df = TrainTestSplit().of(get_or_create_training_set(warehouse, run_date))
    registry = Registry(warehouse)
    required_features = list(
        dict.fromkeys(
            name for release in releases for name in FEATURE_SETS[release.feature_set]
        )
    )
    get_examples = cache(
        partial(
            boosting.laid_out_examples,
            split_df.filter("split = 'train'"),
            required_features,
        )
    )

    def fit_on_shared_examples(
        _: DataFrame, features: Sequence[str], params: Boosting
    ) -> PipelineModel:
        return boosting.fit_examples(get_examples(), features, params)

    for release in releases:
        features = FEATURE_SETS[release.feature_set]
        registry.register(
            release.version,
            release.training_date,
            split_df,
            features,
            EXPERIMENT_PARAMS,
            fitter=fit_on_shared_examples,
        )
    return registry.overview()


def overfitting_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str = DEFAULT_MODEL_VERSION,
    run_date: date = DEFAULT_RUN_DATE,
    trees: int = PRODUCTION_PARAMS.trees,
    with_curve: bool = False,
) -> DataFrame:
    """Cross-validate on five contiguous folds and report the scores with the saved model's R2 and a stability rating."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    training_df = get_or_create_training_set(warehouse, run_date)
    registry, fold_metrics = run_concurrently(
        spark,
        [
            partial(ensure_model, warehouse, version, run_date, trees),
            partial(
                validation.cross_validate,
                training_df,
                feature_names(training_df),
                replace(PRODUCTION_PARAMS, trees=trees),
                other_fits=1,
            ),
        ],
        at_most=boosting.max_concurrent_fits(training_df),
    )
    if with_curve:
        for point in (
            learning_curve(spark, data_dir, warehouse.out_dir)
            .orderBy("sample_size")
            .collect()
        ):
            log.info("In-sample R2 on %d rows: %s", point.sample_size, point.r2)
    overall_metrics = boosting.regression_metrics(
        boosting.predict(registry.load(version), training_df)
    )
    return validation.with_verdict(
        fold_metrics.withColumn("whole_r2", overall_metrics.select("r2").scalar())
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    sizes: Sequence[int] = (50, 100, 200, 300, 500),
) -> DataFrame:
    """Show how the in-sample fit of a small model changes with the number of training rows."""
    training_df = get_training_set(Warehouse(spark, data_dir, out_dir), run_date)
    return validation.learning_curve(
        training_df, feature_names(training_df), UNREGULARIZED_PARAMS, sizes
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    quarters: int = 4,
) -> DataFrame:
    """Evaluate each of the most recent quarters with a model trained only on earlier data."""
    training_df = get_or_create_training_set(
        Warehouse(spark, data_dir, out_dir), run_date
    )
    cutoffs = [quarter_start(run_date, offset) for offset in reversed(range(quarters))]
    return validation.walk_forward(
        training_df, feature_names(training_df), EXPERIMENT_PARAMS, cutoffs
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Measure the lift from adding sentiment, macro and option features to technical ones, on the current quarter."""
    training_df = get_or_create_training_set(
        Warehouse(spark, data_dir, out_dir), run_date
    )
    return validation.compare_feature_sets(
        training_df, FEATURE_SETS, EXPERIMENT_PARAMS, quarter_start(run_date)
    )


def tune_var_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    depths: Sequence[int] = (2, 4, 6),
    tree_counts: Sequence[int] = (25, 50, 100, 200),
) -> DataFrame:
    """Grid search tree depth and tree count, validating on the current quarter, to find where overfitting starts."""
    training_df = get_or_create_training_set(
        Warehouse(spark, data_dir, out_dir), run_date
    )
    cutoff = quarter_start(run_date)
    return validation.search_tree_shapes(
        training_df,
        feature_names(training_df),
        PRODUCTION_PARAMS,
        cutoff,
        depths,
        tree_counts,
    )


def var_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count each ticker's breaches of the predicted value-at-risk in the current quarter."""
    train_df, test_df = _split_at_current_quarter(
        Warehouse(spark, data_dir, out_dir), run_date
    )
    return tails.backtest(
        boosting.predict(boosting.fit(train_df, FEATURES, EXPERIMENT_PARAMS), test_df)
    )


def quantile_var_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    level: float = 0.05,
) -> DataFrame:
    """Model value-at-risk directly as a lower quantile of the next-day return, and score the current quarter."""
    train_df, test_df = _split_at_current_quarter(
        Warehouse(spark, data_dir, out_dir), run_date
    )
    predictions_df = tails.QuantileModel.fit(
        train_df, FEATURES, EXPERIMENT_PARAMS, level
    ).predict(test_df)
    return predictions_df.selectExpr(
        *TICKER_DATE_KEYS,
        "next_day_return",
        "predicted_quantile",
        "next_day_return < predicted_quantile AS breached",
    )


def ensure_model(
    warehouse: Warehouse,
    version: str,
    run_date: date,
    trees: int = PRODUCTION_PARAMS.trees,
    split: TrainTestSplit = TrainTestSplit(),
) -> Registry:
    """Train and register the version on the saved training set if it does not exist, and return the registry."""
    registry = Registry(warehouse)
    if not registry.has(version):
        training_df = get_or_create_training_set(warehouse, run_date)
        registry.register(
            version,
            run_date,
            split.of(training_df),
            feature_names(training_df),
            replace(PRODUCTION_PARAMS, trees=trees),
            split,
        )
    return registry


def _resolve_model_version(
    warehouse: Warehouse, version: str | None, run_date: date
) -> tuple[Registry, str]:
    """Return the registry and the requested, active or default version (in that order), training it if needed."""
    version = version or Registry(warehouse).in_use() or DEFAULT_MODEL_VERSION
    return ensure_model(warehouse, version, run_date), version


def _get_latest_feature_rows(
    warehouse: Warehouse, version: str | None, panel_df: DataFrame
) -> DataFrame:
    """Return the latest prepared row per ticker. If the model is not trained yet, the panel is reused for training."""
    registry = Registry(warehouse)
    is_trained = registry.has(version or registry.in_use() or DEFAULT_MODEL_VERSION)
    return panel.get_latest_rows(
        panel_df if is_trained else share_panel_with_training(warehouse, panel_df)
    )


def quarter_start(day: date, quarters_back: int = 0) -> date:
    """Return the first day of the calendar quarter containing ``day``, shifted back by ``quarters_back`` quarters."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 - quarters_back, 4)
    return date(year, quarter * 3 + 1, 1)


def _split_at_current_quarter(
    warehouse: Warehouse, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets that include the signed next-day return, which the saved training set omits."""
    training_df = materialize(
        panel.build_training_matrix(
            layers.load_prepared_panel(warehouse, run_date), extra=["next_day_return"]
        )
    )
    return validation.split_at(training_df, quarter_start(run_date))
