"""Bag-of-words sentiment model, with per-word weights that are either supplied or learned from stored scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.classes import CLASSES
from riskloom.functions.text import WORD_PATTERN, tokens
from riskloom.models.boosting import apply_training_layout

_MAX_BROADCAST_WORDS = 1_000_000


@dataclass(frozen=True)
class WordWeights:
    """Linear model that sums each token's row of ``weights`` into logits, ignoring out-of-vocabulary tokens.

    Tokens are joined to the weights, so the table can be any size. A typically sized table is broadcast, in
    which case only one row per article is shuffled.
    """

    weights: DataFrame
    class_order: Sequence[str] = CLASSES

    def logits(self, texts_df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``logits``."""
        keys = texts_df.drop("text").columns
        tokens_df = texts_df.select(
            *keys, F.explode_outer(tokens(F.col("text"), WORD_PATTERN)).alias("token")
        )
        can_broadcast = self.weights.count() <= _MAX_BROADCAST_WORDS
        weighted_df = tokens_df.join(
            F.broadcast(self.weights) if can_broadcast else self.weights,
            "token",
            "left",
        )
        weight_sums = (
            F.coalesce(F.sum(_weight_column(name)), F.lit(0.0))
            for name in self.class_order
        )
        return weighted_df.groupBy(*keys).agg(F.array(*weight_sums).alias("logits"))


def fit_word_weights(training_df: DataFrame, buckets: int = 2**18) -> DataFrame:
    """Fit word weights to rows of ``news_id``, ``text`` and ``stored_label`` using multinomial logistic regression.

    Words are hashed into ``buckets``, so no word is dropped and the model size is independent of the vocabulary size.
    Words that collide in a bucket share their weights. The weight columns are named after the classes, so the table
    needs no separate record of the class order.
    """
    indexer = StringIndexerModel.from_labels(list(CLASSES), "stored_label", "label")
    texts_df = apply_training_layout(
        indexer.transform(training_df).select("news_id", "label", "text"), ["news_id"]
    )
    words = tokens(F.col("text"), WORD_PATTERN)
    hashed_df = texts_df.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    )
    estimator = LogisticRegression(
        family="multinomial",
        fitIntercept=False,
        standardization=False,
        regParam=0.01,
        maxIter=30,
    )
    features_df = HashingTF(
        inputCol="hashes", outputCol="features", numFeatures=buckets
    ).transform(hashed_df)
    coefficients = estimator.fit(features_df).coefficientMatrix.toArray()
    (nonzero_buckets,) = coefficients.any(axis=0).nonzero()
    weights = {
        _weight_column(name): row[nonzero_buckets]
        for name, row in zip(CLASSES, coefficients, strict=True)
    }
    bucket_weights_df = training_df.sparkSession.createDataFrame(
        pa.table({"bucket": nonzero_buckets} | weights)
    )

    # MLlib and Spark SQL hash numbers identically, but not strings.
    bucket = F.pmod(F.hash(F.xxhash64("token")), F.lit(buckets))
    vocabulary_df = (
        texts_df.select(F.explode(words).alias("token"))
        .distinct()
        .withColumn("bucket", bucket)
    )
    return vocabulary_df.join(bucket_weights_df, "bucket").drop("bucket")


def _weight_column(class_name: str) -> str:
    return f"{class_name.lower()}_weight"
