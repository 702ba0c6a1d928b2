"""Test that block-based tree training matches MLlib while making fewer passes over the data."""

import re
from dataclasses import replace
from datetime import date
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models import boosting, tails
from riskloom.models.bins import pack_bins, unpack_bins, with_sample_bits
from riskloom.models.boosting import Boosting
from riskloom.models.trees import GrowingTree
from riskloom.plans import training
from riskloom.plans.features import TRAINING_SET
from riskloom.session import materialize
from riskloom.sources.history import save_dataset
from riskloom.sources.warehouse import Warehouse
from tests.helpers import plan_of, count_stages, to_sorted_tuples

FEATURE_EXPRS = {
    "wave": "sin(id)",
    "noise": "cos(id * id)",
    "steps": "int(id % 7 - 2)",
    "rare": "if(id % 11 = 0, sin(3 * id), 0)",
    "flat": "1D",
}
FEATURES = list(FEATURE_EXPRS)
CUTOFF = date(2025, 6, 1)
LABEL_EXPR = "sin(id) * (id % 7) + sin(id * id) AS var_95"


def make_training_df(spark, num_rows):
    key_exprs = (
        "string(id DIV 200) AS ticker",
        "DATE '2025-01-01' + int(id % 200) AS date",
    )
    return materialize(
        spark.range(num_rows).selectExpr(
            *key_exprs,
            *(f"{sql} AS {name}" for name, sql in FEATURE_EXPRS.items()),
            LABEL_EXPR,
        )
    )


def shape_and_values(model):
    debug_string = model.stages[-1].toDebugString.partition("Tree 0")[2]
    return re.sub(r"Predict: \S+", "", debug_string), [
        float(value) for value in re.findall(r"Predict: (\S+)", debug_string)
    ]


@pytest.mark.parametrize(
    "count, learner",
    [
        (1, Boosting(trees=2)),
        (
            3_000,
            Boosting(
                trees=3, depth=3, row_share=1.0, feature_share=1.0, min_leaf_rows=100
            ),
        ),
        (15_000, Boosting(trees=10)),
        (450_000, Boosting(trees=2, depth=3)),
    ],
)
def test_trees_match_mllib(spark, count, learner):
    examples = boosting.laid_out_examples(make_training_df(spark, count), FEATURES)
    models = (
        boosting.fit_examples(examples, FEATURES, estimator)
        for estimator in (learner, learner.estimator())
    )
    (shape, values), (expected_shape, expected_values) = map(shape_and_values, models)
    assert shape == expected_shape and values == pytest.approx(
        expected_values, abs=1e-10
    )


def test_each_tree_level_runs_in_one_stage_without_shuffle(spark):
    examples = boosting.laid_out_examples(make_training_df(spark, 2_000), FEATURES)
    learner = Boosting(depth=2)
    fit_fns = (
        partial(
            boosting.fit_examples, examples, FEATURES, replace(learner, trees=num_trees)
        )
        for num_trees in (1, 4)
    )
    one_tree_stages, four_tree_stages = (
        count_stages(spark, fit_fn) for fit_fn in fit_fns
    )
    assert four_tree_stages - one_tree_stages == 3 * 2


@pytest.mark.parametrize(
    "column, value", [("wave", None), ("wave", "NaN"), ("var_95", "Infinity")]
)
def test_fit_rejects_non_finite_values(spark, column, value):
    invalid_col = F.when(F.col("ticker") == "1", F.lit(value).cast("double")).otherwise(
        F.col(column)
    )
    with pytest.raises(Exception, match="must be finite"):
        boosting.fit(
            make_training_df(spark, 300).withColumn(column, invalid_col),
            FEATURES,
            Boosting(trees=1),
        )


@pytest.mark.parametrize(
    "job, fits",
    [
        (partial(training.overfitting_check, trees=1), 6),
        (partial(training.retrain_and_promote, trees=1), 2),
        (partial(training.training_run, trees=1), 1),
        (partial(training.walk_forward_validation, quarters=1), 1),
    ],
)
def test_jobs_use_block_based_training_for_every_model(
    spark, data_dir, out_dir, monkeypatch, job, fits
):
    df = make_training_df(spark, 1_000).withColumn("date", F.date_sub("date", 30))
    save_dataset(df, Warehouse(spark, data_dir, out_dir).path(TRAINING_SET))
    monkeypatch.setattr(
        boosting, "fit_trees", fit_trees_spy := Mock(wraps=boosting.fit_trees)
    )
    assert (
        job(spark, data_dir, out_dir).collect()
        and len(fit_trees_spy.call_args_list) == fits
    )


def test_large_fit_aggregates_at_most_half_the_rows_per_level_below_root(
    spark, monkeypatch
):
    rows_per_level = []
    original_grow = GrowingTree.grow

    def grow_and_count(tree, histograms):
        histograms = list(histograms)
        rows_per_level.append(sum(histogram[0, 0].sum() for histogram in histograms))
        original_grow(tree, iter(histograms))

    monkeypatch.setattr(GrowingTree, "grow", grow_and_count)
    examples = boosting.laid_out_examples(make_training_df(spark, 100_000), FEATURES)
    learner = Boosting(trees=1, row_share=1.0)
    models = (
        boosting.fit_examples(examples, FEATURES, estimator)
        for estimator in (learner, learner.estimator())
    )
    (shape, values), (expected_shape, expected_values) = map(shape_and_values, models)
    assert shape == expected_shape and values == pytest.approx(
        expected_values, abs=1e-10
    )
    assert (
        len(rows_per_level) == 4
        and rows_per_level[0] == 100_000
        and max(rows_per_level[1:]) <= 50_000
    )


@pytest.mark.parametrize("radix", [1, 6, 32, 34, 41])
def test_pack_bins_round_trip(radix):
    bins = np.random.default_rng(radix).integers(0, radix, (7, 500), np.uint8)
    bins[:, 0] = radix - 1
    assert np.array_equal(
        list(map(unpack_bins(pack_bins(bins, radix), radix), range(7))), bins
    )


def test_long_fit_reuses_and_unpersists_cached_predictions(spark, monkeypatch):
    examples = boosting.laid_out_examples(make_training_df(spark, 2_000), FEATURES)
    learner = Boosting(trees=42, depth=1)
    sc = spark.sparkContext
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    monkeypatch.setattr(sc, "broadcast", broadcast_spy := Mock(wraps=sc.broadcast))
    shape, values = shape_and_values(boosting.fit_examples(examples, FEATURES, learner))
    assert (
        broadcast_spy.call_count == 2
        and set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids
    )
    expected_shape, expected_values = shape_and_values(
        boosting.fit_examples(examples, FEATURES, learner.estimator())
    )
    assert shape == expected_shape and values == pytest.approx(
        expected_values, abs=1e-10
    )


def test_predict_matches_pipeline_transform_without_vector_assembler(
    spark, monkeypatch
):
    df = make_training_df(spark, 1_000)
    model = boosting.fit(df, FEATURES, Boosting(trees=2, depth=2))
    expected = to_sorted_tuples(model.transform(df).drop("features"))
    monkeypatch.setattr(model.stages[0], "_transform", Mock(side_effect=AssertionError))
    assert to_sorted_tuples(boosting.predict(model, df)) == expected
    for value in (None, "NaN"):
        invalid_col = F.when(
            F.col("ticker") == "1", F.lit(value).cast("double")
        ).otherwise(F.col("wave"))
        with pytest.raises(Exception, match="must not be null or NaN"):
            boosting.predict(model, df.withColumn("wave", invalid_col)).collect()


def test_row_sampling_for_many_trees_avoids_whole_stage_codegen(spark):
    examples = make_training_df(spark, 300).select("wave", "var_95")
    sample_bits_df = with_sample_bits(examples, range(200), 0.7)
    assert plan_of(sample_bits_df).splitlines()[1].startswith("Project")
    last_tree_df = sample_bits_df.selectExpr(
        "numbers[0]", "numbers[1]", "from_192 >= 128"
    )
    assert to_sorted_tuples(last_tree_df) == to_sorted_tuples(
        examples.select("*", F.rand(200) < 0.7)
    )


def test_quantile_model_counts_rows_only_once_before_repartitioning(spark, monkeypatch):
    df = make_training_df(spark, 500).withColumnRenamed("var_95", "next_day_return")
    counted_plans, original_count = [], type(df).count
    monkeypatch.setattr(
        type(df),
        "count",
        lambda self: counted_plans.append(plan_of(self)) or original_count(self),
    )
    tails.QuantileModel.fit(df, FEATURES, Boosting(trees=1, depth=1), 0.05)
    assert len(counted_plans) == 1 and "FileScan parquet" in counted_plans[0]
