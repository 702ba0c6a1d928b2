"""Test the model studies on the sample tables: row counts against reference SQL, and accuracy on held-out rows."""

import re
from datetime import date
from functools import partial

import numpy as np
import pytest

from riskloom.models.boosting import regression_metrics
from riskloom.plans import features, training
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    plan_of,
    run_reference_sql,
    to_sorted_tuples,
)

CUTOFF = date(2025, 4, 1)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """Return the job arguments ``(spark, data_dir, out_dir)`` for a warehouse with a saved training set."""
    job_args = (
        spark,
        str(data_root / "sf0.01"),
        str(tmp_path_factory.mktemp("warehouse")),
    )
    features.training_set(*job_args)
    return job_args


@pytest.fixture(scope="module")
def labelled(data_root):
    return (
        run_reference_sql(data_root / "sf0.01", "labelled_rows")
        .to_pandas()
        .sort_values(["ticker", "date"])
    )


def compute_mean_baseline(labelled, start, end=date.max):
    """Return the train and test row counts and the test RMSE of always predicting the training mean."""
    train = labelled.var_95[labelled.date < start]
    test = labelled.var_95[labelled.date.between(start, end, "left")]
    return (
        len(train),
        len(test),
        pytest.approx(np.sqrt(((test - train.mean()) ** 2).mean())),
    )


def test_train_test_split_is_unchanged_by_saving_training_set(folders):
    assert_tables_equal(
        training.train_test_split(*folders[:2]), training.train_test_split(*folders)
    )


def test_model_registry_keeps_first_model_per_version(folders):
    registry_df = training.model_registry(*folders)
    expected = [("v1.0", date(2025, 6, 26), 9), ("v1.1", date(2025, 6, 30), 26)]
    assert (
        to_sorted_tuples(registry_df, "model_version", "training_date", "num_features")
        == expected
    )
    for row in registry_df.collect():
        assert (
            0 < row.importance_rows <= min(20, row.num_features)
            and row.test_accuracy > 0.1
            and row.mape < row.rmse
        )


def test_learning_curve_trains_on_first_n_rows(folders, labelled):
    (point,) = training.learning_curve(*folders, sizes=[200]).collect()
    head = labelled[:200]
    assert point[:4] == (
        200,
        head.ticker.iloc[-1],
        head.date.iloc[-1],
        pytest.approx(head.var_95.mean()),
    )
    assert 0.9 < point.r2 <= 1


def test_walk_forward_validation_beats_mean_baseline_every_quarter(folders, labelled):
    quarter_starts = [
        date(2024, 7, 1),
        date(2024, 10, 1),
        date(2025, 1, 1),
        CUTOFF,
        date(2025, 7, 1),
    ]
    folds = sorted(training.walk_forward_validation(*folders).collect())
    for row, start, end in zip(
        folds, quarter_starts[:-1], quarter_starts[1:], strict=True
    ):
        assert (
            row[:4] == (start, *compute_mean_baseline(labelled, start, end))
            and row.mae < row.rmse < row.baseline_rmse
        )


def test_every_feature_group_beats_mean_baseline(folders, labelled):
    rows_by_feature_set = {
        row.feature_set: row
        for row in training.feature_group_ablation(*folders).collect()
    }
    assert [
        rows_by_feature_set[name].num_features for name in training.FEATURE_SETS
    ] == [9, 14, 16, 14, 26]
    for row in rows_by_feature_set.values():
        assert (
            row[2:5] == compute_mean_baseline(labelled, CUTOFF)
            and row.rmse < row.baseline_rmse
        )
        assert row.rmse_gain == rows_by_feature_set["technical"].rmse - row.rmse


def test_more_trees_reduce_train_rmse(folders, labelled):
    small_model, large_model = sorted(
        training.tune_var_model(*folders, depths=[2], tree_counts=[2, 10]).collect()
    )
    assert small_model[2:5] == compute_mean_baseline(labelled, CUTOFF)
    assert (
        large_model.train_rmse < small_model.train_rmse
        and large_model.test_rmse < large_model.baseline_rmse
    )


def test_var_backtest_breach_rate_is_in_expected_range(folders, labelled):
    report = training.var_backtest(*folders).toPandas().set_index("ticker").sort_index()
    returns = labelled[labelled.date >= CUTOFF].groupby("ticker").next_day_return
    assert report.num_days.equals(returns.size()) and np.allclose(
        report.worst_return, returns.min()
    )
    assert 0.05 < report.breaches.sum() / report.num_days.sum() < 0.15


def test_quantile_model_is_calibrated_and_beats_constant_baseline(folders, labelled):
    predictions = training.quantile_var_model(*folders).toPandas()

    def pinball_loss(quantile):
        residual = predictions.next_day_return - quantile
        return np.maximum(0.05 * residual, -0.95 * residual).mean()

    assert (
        len(predictions) == (labelled.date >= CUTOFF).sum()
        and 0.03 < predictions.breached.mean() < 0.07
    )
    assert pinball_loss(predictions.predicted_quantile) < pinball_loss(
        labelled.next_day_return[labelled.date < CUTOFF].quantile(0.05)
    )


@pytest.mark.parametrize(
    "job", [training.explain_var_forecast, training.macro_stress_test]
)
def test_first_forecast_computes_feature_panel_only_once(
    folders, out_dir, monkeypatch, job
):
    monkeypatch.setattr(
        training, "ensure_model", partial(training.ensure_model, trees=1)
    )
    assert not re.search(
        r"MapInArrow|windowspecdefinition\(ticker", plan_of(job(*folders[:2], out_dir))
    )
    warehouses = Warehouse(*folders[:2], out_dir), Warehouse(*folders)
    assert_tables_equal(
        *(
            features.get_or_create_training_set(warehouse, date(2025, 6, 30))
            for warehouse in warehouses
        )
    )
