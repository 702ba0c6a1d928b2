"""Tests for model fitting, registration and validation, using small ensembles on synthetic data with a known signal."""

import subprocess
import sys
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from riskloom.models import boosting, stress, tails
from riskloom.models.boosting import PREDICTION_COL, Boosting, TrainTestSplit
from riskloom.operators import panel
from riskloom.plans import training
from riskloom.plans.features import TRAINING_SET
from riskloom.session import materialize
from riskloom.sources.history import save_dataset
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from tests.helpers import assert_tables_equal, day, make_df, to_sorted_tuples

FEATURES = ["noise", "volatility_20d", "flat"]
SMALL_BOOSTING_PARAMS = Boosting(
    trees=3, depth=2, learning_rate=0.3, row_share=1.0, feature_share=1.0
)
CUTOFF = date(2025, 4, 1)


@pytest.fixture(scope="module")
def planted():
    """Synthetic returns that scale with ``volatility_20d``, sorted by ticker and date, with a few edge-case tickers."""
    rng = np.random.default_rng(5)
    tickers = sorted(["", "a", "É", "Z", *(f"T{n}" for n in range(7))])
    keys = [(ticker, day(n)) for ticker in tickers for n in range(-150, 173)]
    pdf = pd.DataFrame(keys, columns=["ticker", "date"])
    pdf = pdf.assign(
        noise=rng.normal(size=len(pdf)),
        volatility_20d=rng.uniform(0, 0.06, len(pdf)),
        flat=1.0,
    )
    pdf["next_day_return"] = rng.normal(0, pdf.volatility_20d)
    return pdf.assign(var_95=-1.645 * np.sqrt(252) * pdf.next_day_return.abs())


@pytest.fixture(scope="module")
def rows(spark, planted):
    return materialize(spark.createDataFrame(planted.sample(frac=1, random_state=0)))


@pytest.fixture
def warehouse(spark, rows, data_dir, out_dir):
    """A warehouse with the synthetic rows saved as its training set."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    save_dataset(rows.drop("next_day_return"), warehouse.path(TRAINING_SET))
    return warehouse


def rmse(actual, predicted):
    return np.sqrt(((actual - predicted) ** 2).mean())


def r2(predictions):
    return 1 - rmse(
        predictions.var_95, predictions[PREDICTION_COL]
    ) ** 2 / predictions.var_95.var(ddof=0)


def test_production_params_are_passed_to_estimator(spark):
    params = {
        param.name: value
        for param, value in training.PRODUCTION_PARAMS.estimator()
        .extractParamMap()
        .items()
    }
    expected = {
        "maxIter": 200,
        "maxDepth": 4,
        "stepSize": 0.05,
        "subsamplingRate": 0.7,
        "minInstancesPerNode": 5,
    }
    assert (
        params.items()
        >= (expected | {"featureSubsetStrategy": "0.49", "seed": 42}).items()
    )


def test_train_test_split_is_uniform_and_independent_of_row_order(
    spark, warehouse, rows, data_dir, out_dir
):
    split_df = training.train_test_split(spark, data_dir, out_dir)
    assert_tables_equal(
        split_df, TrainTestSplit().of(rows.repartition(3)).select(*split_df.columns)
    )
    split_pdf = split_df.toPandas()
    for group_keys in (
        split_pdf.ticker,
        split_pdf.date.map(lambda d: d.month),
        np.zeros(len(split_pdf)),
    ):
        for _, assignments in split_pdf.split.groupby(group_keys):
            assert abs((assignments == "test").mean() - 0.2) < 1.5 / np.sqrt(
                len(assignments)
            )
    assert to_sorted_tuples(split_df) != to_sorted_tuples(
        training.train_test_split(spark, data_dir, out_dir, seed=1)
    )


def test_fit_ignores_row_order_and_predict_ignores_column_order(rows):
    subsampling_params = replace(SMALL_BOOSTING_PARAMS, row_share=0.5)
    first_model, second_model = (
        boosting.fit(df, FEATURES, subsampling_params)
        for df in (rows, rows.repartition(5))
    )
    reordered_df = boosting.predict(second_model, rows.select(*reversed(rows.columns)))
    assert_tables_equal(
        boosting.predict(first_model, rows),
        reordered_df.select(*rows.columns, PREDICTION_COL),
    )
    with pytest.raises(ValueError, match="no rows"):
        boosting.fit(rows.limit(0), FEATURES, SMALL_BOOSTING_PARAMS)


FIT_SCRIPT = """
from riskloom.models.boosting import Boosting, fit
from riskloom.session import build_session
columns = "string(id DIV 99) AS ticker", "id AS date", "sin(id) AS x", "sin(id) + cos(id * id) AS var_95"
rows = build_session("local[1]").range(50_000).selectExpr(*columns)
print(fit(rows, ["x"], Boosting(trees=2, depth=2)).stages[-1].toDebugString.partition("Tree 0")[2])
"""


def test_fitted_trees_are_independent_of_core_count(spark, capsys, pytestconfig):
    command = [sys.executable, "-c", FIT_SCRIPT]
    single_core_output = subprocess.run(
        command, cwd=pytestconfig.rootpath, capture_output=True, text=True, timeout=300
    ).stdout
    exec(FIT_SCRIPT.replace('build_session("local[1]")', "spark"), {"spark": spark})
    assert (
        "Predict" in single_core_output
        and capsys.readouterr().out == single_core_output
    )


def test_cutoff_split_applies_to_training_and_prediction(
    spark, warehouse, planted, data_dir, out_dir
):
    (model_card,) = training.training_run(
        spark, data_dir, out_dir, version="dated", trees=1, cutoff=CUTOFF
    ).collect()
    test_df = training.predict_var(spark, data_dir, out_dir).where("split = 'test'")
    assert (
        model_card.test_rows
        == test_df.where(F.col("date") >= CUTOFF).count()
        == (planted.date >= CUTOFF).sum()
    )
    assert test_df.count() == model_card.test_rows


def test_challenger_is_promoted_only_if_it_beats_champion(
    spark, warehouse, planted, data_dir, out_dir
):
    def retrain(**options):
        return sorted(
            training.retrain_and_promote(spark, data_dir, out_dir, **options).collect()
        )

    assert retrain(trees=1, cutoff=date(2030, 1, 1)) == []
    champion, challenger = retrain(trees=1)
    test_labels = planted.var_95[planted.date >= CUTOFF]
    for row, cutoff in ((champion, date(2025, 1, 1)), (challenger, CUTOFF)):
        train_labels = planted.var_95[planted.date < cutoff]
        assert row[1:5] == (
            cutoff,
            len(train_labels),
            len(test_labels),
            pytest.approx(rmse(test_labels, train_labels.mean())),
        )
    challenger_wins = challenger.rmse < champion.rmse
    assert (champion.status, champion.in_use) == ("deployed", not challenger_wins)
    assert (challenger.status, challenger.in_use) == (
        "deployed" if challenger_wins else "rejected",
        challenger_wins,
    )
    assert retrain(trees=2) == [champion, challenger]

    # Shifting only the training labels yields a worse challenger; shifting all labels yields a better one.
    for version, shift_mask in (("v2", planted.date < CUTOFF), ("v3", True)):
        shifted_pdf = planted.assign(var_95=planted.var_95 + 9 * shift_mask).drop(
            columns="next_day_return"
        )
        save_dataset(spark.createDataFrame(shifted_pdf), warehouse.path(TRAINING_SET))
        versions = retrain(trees=1, version=version)
    assert [(row.status, row.in_use) for row in versions[2:]] == [
        ("rejected", False),
        ("deployed", True),
    ]
    assert (
        training.predict_var(spark, data_dir, out_dir)
        .agg(F.avg(PREDICTION_COL))
        .first()[0]
        > 8
    )


def test_stress_scenarios_replace_only_macro_features(spark):
    macro_cols = [
        name.removeprefix("market_") if "put_call" in name else name
        for name in panel.MACRO_FEATURES
    ]
    macro_rows = [
        (0, 40, 1, 90, 99),
        (1, 40, 0, 90, 1),
        (2, 10, 0, 120, 1),
        (3, 80, None, 200, 1),
    ]
    macro_df = make_df(
        spark,
        "date date, " + ", ".join(f"{name} double" for name in macro_cols),
        [
            (day(n), vix, 0, 0, slope, dollar, ratio, 0)
            for n, vix, slope, dollar, ratio in macro_rows
        ],
    )
    features = ["volatility_20d", "vix", "market_put_call_ratio"]
    schema = "ticker string, date date, " + ", ".join(
        f"{name} double" for name in [*features, "var_95"]
    )
    train_df = make_df(
        spark,
        schema,
        [(str(n), day(n), *x, sum(x)) for n, x in enumerate(np.tri(4, 3, -1).tolist())],
    )
    model = boosting.fit(train_df, features, LinearRegression(regParam=1e-12))
    baseline_df = train_df.where("ticker = '3'")

    stressed_df = stress.stress_test(
        model, baseline_df, stress.build_scenarios(macro_df)
    )
    expected_scenarios = [
        ("highest_dollar", 2, 12),
        ("highest_vix", 1, 42),
        ("lowest_slope", 2, 12),
        ("lowest_vix", 2, 12),
    ]
    assert to_sorted_tuples(
        stressed_df, "scenario", "scenario_date", "stressed_var_95", "var_change"
    ) == [
        (name, day(n), pytest.approx(stressed_var), pytest.approx(stressed_var - 3))
        for name, n, stressed_var in expected_scenarios
    ]
    custom_dates_df = stress.stress_test(
        model, baseline_df, stress.build_scenarios(macro_df, [day(0), day(3)])
    )
    assert to_sorted_tuples(custom_dates_df, "scenario", "stressed_var_95") == [
        ("2025-01-06", pytest.approx(1 + 40 + 10))
    ]


def test_cross_validation_uses_contiguous_folds(
    spark, warehouse, rows, planted, data_dir, out_dir
):
    folds = (
        training.overfitting_check(spark, data_dir, out_dir, trees=2)
        .toPandas()
        .sort_values("fold")
    )
    expected_folds = [
        planted.iloc[indices] for indices in np.array_split(np.arange(len(planted)), 5)
    ]
    expected_boundaries = [
        (len(fold), fold.ticker.iloc[0], fold.date.iloc[0]) for fold in expected_folds
    ]
    assert (
        list(zip(folds.num_rows, folds.first_ticker, folds.first_date))
        == expected_boundaries
    )

    fold_model = boosting.fit(
        spark.createDataFrame(pd.concat(expected_folds[1:])),
        FEATURES,
        replace(training.PRODUCTION_PARAMS, trees=2),
    )
    fold_predictions = boosting.predict(
        fold_model, spark.createDataFrame(expected_folds[0])
    ).toPandas()
    all_predictions = training.predict_var(spark, data_dir, out_dir).toPandas()
    expected = [
        r2(fold_predictions),
        r2(all_predictions),
        folds.fold_r2.mean(),
        folds.fold_r2.std(ddof=0),
    ]
    assert list(
        folds.iloc[0][["fold_r2", "whole_r2", "mean_r2", "std_r2"]]
    ) == pytest.approx(expected)


def test_backtest_counts_only_strict_breaches(spark):
    predictions = [
        ("A", -0.03, -0.02 * np.sqrt(252)),
        ("A", 0.0, 0.0),
        ("A", 0.5, -0.04 * np.sqrt(252)),
    ]
    report_df = tails.backtest(
        make_df(
            spark,
            f"ticker string, next_day_return double, {PREDICTION_COL} double",
            predictions,
        )
    )
    assert to_sorted_tuples(report_df) == [
        ("A", 3, -0.03, pytest.approx(-0.02), 1, 1 / 3)
    ]
