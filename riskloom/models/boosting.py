"""Train/test splitting, training, scoring and evaluation of regression models with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from weakref import WeakKeyDictionary

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions import aggregates
from riskloom.functions.numeric import hash_uniform
from riskloom.models.trees import fit_trees
from riskloom.operators.panel import LABEL
from riskloom.session import checkpoint
from riskloom.settings import SEED, TICKER_DATE_KEYS

PREDICTION_COL = "predicted_var_95"

# A fit runs hundreds of jobs over the same rows, so partitions should be neither tiny nor too large to cache.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 1_000_000
# Cached blocks for this many rows take at most about 350 MB.
_CACHED_ROWS_PER_CORE = 3_000_000

# Counting a checkpointed DataFrame reads all its columns, so cache the row count of each training layout.
_layout_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared-error loss. Defaults match the deployed model."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.7
    feature_share: float = 0.49
    min_leaf_rows: int = 5
    seed: int = SEED

    def estimator(self) -> GBTRegressor:
        """Build the equivalent MLlib estimator. Rows are sampled per tree and features per split."""
        return GBTRegressor(
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class TrainTestSplit:
    """Holds out rows on or after the ``cutoff`` date or, without a cutoff, a fraction selected by a seeded hash."""

    test_share: float = 0.2
    seed: int = SEED
    cutoff: date | None = None

    def is_test(self, keys: Sequence[str] = TICKER_DATE_KEYS) -> Column:
        """Return a boolean column that is true for rows in the test set."""
        return (
            F.col("date") >= self.cutoff
            if self.cutoff
            else hash_uniform(keys, self.seed) < self.test_share
        )

    def of(self, rows: DataFrame, keys: Sequence[str] = TICKER_DATE_KEYS) -> DataFrame:
        """Add a ``split`` column with the value 'train' or 'test'."""
        return rows.withColumn(
            "split", F.when(self.is_test(keys), "test").otherwise("train")
        )


def assemble_examples(
    rows: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``features`` vector and ``label`` columns that MLlib expects, plus the columns in ``keep``."""
    return (
        _assembler(features)
        .transform(rows)
        .select("features", F.col(label).alias("label"), *keep)
    )


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def apply_training_layout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition, sort and checkpoint rows for use in one or more fits.

    Sampling depends on row position, so the layout is determined only by the data, never by the cluster. Partition
    count and partition size grow at the same rate until the size reaches its limit. The checkpoint avoids recomputing
    the upstream lineage when an executor is lost.
    """
    num_rows = rows.count()
    if num_rows == 0:
        raise ValueError("There are no rows to fit a model on")
    num_partitions = math.ceil(
        max(math.sqrt(num_rows / _FEWEST_ROWS_PER_TASK), num_rows / _MOST_ROWS_PER_TASK)
    )
    training_df = checkpoint(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
    _layout_row_counts[training_df] = num_rows
    return training_df


def max_concurrent_fits(rows: DataFrame) -> int:
    """Return how many models to fit concurrently: many when scheduling dominates, one when a fit fills memory."""
    row_capacity = (
        rows.sparkSession.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    )
    return max(row_capacity // max(rows.count(), 1), 1)


def fit(
    rows: DataFrame,
    features: Sequence[str],
    learner: Boosting | Estimator,
    label: str = LABEL,
) -> PipelineModel:
    """Fit a model on materialised rows keyed by ticker and date. The model records its feature names and order.

    ``learner`` can be boosting hyperparameters or any MLlib-style estimator.
    """
    return fit_examples(laid_out_examples(rows, features, label), features, learner)


def laid_out_examples(
    rows: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the features, ``label``, keys and ``keep`` columns and apply the training layout for one or more fits."""
    return apply_training_layout(
        rows.select(*features, F.col(label).alias("label"), *TICKER_DATE_KEYS, *keep),
        TICKER_DATE_KEYS,
    )


def fit_examples(
    examples: DataFrame, features: Sequence[str], learner: Boosting | Estimator
) -> PipelineModel:
    """Fit a model on examples in training layout, or on any filtered subset of them."""
    if isinstance(learner, Boosting):
        return fit_depths(examples, features, learner, [learner.depth])[0]
    return PipelineModel(
        [_assembler(features), learner.fit(_assembler(features).transform(examples))]
    )


def fit_depths(
    examples: DataFrame,
    features: Sequence[str],
    learner: Boosting,
    depths: Sequence[int],
) -> list[PipelineModel]:
    """Fit one boosted model per depth on examples in training layout, sharing the passes over the data."""
    numeric_df = examples.select(
        *(F.col(name).cast("double") for name in (*features, "label"))
    )
    gbt_models = fit_trees(
        numeric_df,
        _layout_row_counts.get(examples) or examples.count(),
        learner.estimator(),
        depths,
    )
    return [
        PipelineModel([_assembler(features), gbt_model]) for gbt_model in gbt_models
    ]


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's feature names in input order."""
    return model.stages[0].getInputCols()


def predict(
    model: PipelineModel, rows: DataFrame, name: str = PREDICTION_COL
) -> DataFrame:
    """Add the model's prediction to a batch or streaming DataFrame. Features are matched by name."""
    features = get_feature_names(model)
    regressor = model.stages[-1]
    numeric_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    }
    if (
        len(model.stages) == 2
        and isinstance(regressor, GBTRegressionModel)
        and numeric_cols.issuperset(features)
    ):
        scored_df = regressor.transform(
            rows.select("*", _dense_vector(features).alias("features"))
        )
    else:
        scored_df = model.transform(rows)
    return scored_df.drop("features").withColumnRenamed("prediction", name)


def _dense_vector(features: Sequence[str]) -> Column:
    """Assemble an always-dense feature vector. A sparse one would need an index search at every split of every tree."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    missing_value_error = F.raise_error("Features must not be null or NaN")
    return array_to_vector(
        F.when(~F.array_contains(values, math.nan), values).otherwise(
            missing_value_error
        )
    )


def regression_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count, RMSE, MAE and R2 per group in a single pass."""
    label_and_prediction = F.col(LABEL), F.col(PREDICTION_COL)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        aggregates.rmse(*label_and_prediction).alias("rmse"),
        aggregates.mae(*label_and_prediction).alias("mae"),
        aggregates.r2(*label_and_prediction).alias("r2"),
    )
