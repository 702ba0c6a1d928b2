"""Versioned value-at-risk models with their metrics and feature importances."""

import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import aggregates
from riskloom.models import boosting
from riskloom.operators.ordering import top_n
from riskloom.operators.panel import LABEL
from riskloom.settings import TICKER_DATE_KEYS
from riskloom.sources.folders import glob, get_latest_committed_write, next_write_path
from riskloom.sources.schemas import FEATURE_IMPORTANCE, MODEL_METADATA
from riskloom.sources.tables import read_parquet
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "boosted_var_predictor"
STORED_IMPORTANCES = 20
# Model statuses: deployed, rejected in favour of the deployed model, or used only by the job that trained it.
IN_SERVICE = "deployed"
REJECTED = "rejected"
STUDIED = "study"

_MODEL_CARD_SCHEMA = (
    f"{MODEL_METADATA.schema}, train_rmse double, train_mae double, baseline_rmse double, features array<string>, "
    "test_share double, split_seed int, cutoff_date date, last_train_date date, earlier_versions bigint"
)
# Subset of MLlib's saved tree node schema covering each node's split, prediction and row count.
_TREE_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, rawCount: bigint, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def rank_features_by_split_count(
    nodes: DataFrame, features: Sequence[str], limit: int
) -> DataFrame:
    """Rank features by the number of tree nodes that split on them. Unused features are omitted.

    This differs from MLlib's ``featureImportances``, which measures each feature's share of the gain.
    """
    feature_name = F.lit(list(features))[F.col("nodeData.split.featureIndex")].alias(
        "feature_name"
    )
    split_count = F.count("*").cast("double").alias("importance_score")
    importance_df = (
        nodes.filter("nodeData.leftChild >= 0").groupBy(feature_name).agg(split_count)
    )
    return top_n(
        importance_df, [F.desc("importance_score"), "feature_name"], limit, "rank"
    )


def _build_model_card(
    model: PipelineModel, df: DataFrame, split: boosting.TrainTestSplit
) -> DataFrame:
    is_train, is_test = (
        F.col("split") == split_name for split_name in ("train", "test")
    )
    train, test = (
        (F.when(in_split, F.col(LABEL)), F.col(boosting.PREDICTION_COL))
        for in_split in (is_train, is_test)
    )
    features = boosting.get_feature_names(model)
    return boosting.predict(model, df).agg(
        F.lit(MODEL_NAME).alias("model_name"),
        aggregates.r2(*train).alias("train_accuracy"),
        aggregates.r2(*test).alias("test_accuracy"),
        aggregates.rmse(*test).alias("rmse"),
        aggregates.mae(*test).alias("mape"),
        F.lit(len(features)).alias("num_features"),
        F.count("*").alias("num_rows"),
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        aggregates.rmse(*train).alias("train_rmse"),
        aggregates.mae(*train).alias("train_mae"),
        F.hypot(F.stddev_pop(test[0]), F.avg(test[0]) - F.avg(train[0])).alias(
            "baseline_rmse"
        ),
        F.lit(features).alias("features"),
        F.lit(float(split.test_share)).alias("test_share"),
        F.lit(split.seed).alias("split_seed"),
        F.lit(split.cutoff).cast("date").alias("cutoff_date"),
        F.max(F.when(is_train, F.col("date"))).alias("last_train_date"),
    )
