"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from riskloom.llm.batches import to_list_array, map_texts
from riskloom.llm.learning import (
    SampleLimits,
    descend,
    sample_labelled_docs,
    prior_logit,
    sigmoid,
)
from riskloom.llm.random_indexing import (
    DIMENSIONS,
    POOLED_SIZE,
    pool_word_vectors,
    build_word_vectors,
)

_DESCENT_STEPS = 300
_WEIGHT_DECAY = 0.05
# One in every N labelled rows is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of good quality for each feature row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(
            (features - self.centre) / self.scale @ hidden_weights + hidden_bias, 0
        )
        return (hidden @ output_weights + output_bias) / self.temperature

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimises held-out log loss, or ``self`` if a class is missing.

        Labels are smoothed as in Platt (1999). Otherwise, perfectly classified rows would drive the temperature to zero.
        """
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        if not n_positive or not n_negative:
            return self
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        logits = self.logits(features) * self.temperature / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train a network by minimising log loss with weight decay. If a class is missing, it predicts a constant."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    initial_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    layers = [
        initial_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.array([prior_logit(labels)]),
    ]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(n_features), np.ones(n_features), layers)
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    # Scale the mean vector so its total variance matches that of each scalar feature and it doesn't dominate them.
    scale[:DIMENSIONS] *= DIMENSIONS**0.5
    inputs = ((features - centre) / scale).astype(np.float32)
    targets = labels.astype(np.float32)

    def compute_gradients(
        w1: np.ndarray, b1: np.ndarray, w2: np.ndarray, b2: np.ndarray
    ) -> list:
        hidden = np.maximum(inputs @ w1 + b1, 0)
        errors = sigmoid(hidden @ w2 + b2) - targets
        hidden_errors = np.outer(errors, w2) * (hidden > 0)
        grad_w1 = inputs.T @ hidden_errors + _WEIGHT_DECAY * w1
        grad_w2 = errors @ hidden + _WEIGHT_DECAY * w2
        return [grad_w1, hidden_errors.sum(axis=0), grad_w2, errors.sum()]

    layers = [layer.astype(np.float32) for layer in layers]
    return Network(
        centre, scale, descend(compute_gradients, layers, _DESCENT_STEPS, rate=0.03)
    )


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size broadcast table of word vectors and the network that scores the pooled vectors."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is of good quality.

        Null, empty and blank texts score 0. Rows are scored independently, so duplicate rows get the same score, other
        columns are ignored and an empty DataFrame stays empty.
        """
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        features = pool_word_vectors(texts, self.vectors.value)
        has_words = features[:, :-1].any(axis=1)
        return pa.array(
            np.where(has_words, sigmoid(self.network.logits(features)), 0.0)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    hidden_units: int = 32,
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Build word vectors from all documents, and fit the network on a bounded sample of the labelled ones.

    Invalid and duplicate labels are handled as in ``sample_labelled_docs``. If a class is missing, every non-blank
    text is scored with the smoothed fraction of positive labels, which is 0.5 when there are no labels.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        build_word_vectors(docs, text_col, seed)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            pool_word_vectors(texts, vectors.value).ravel(),
            np.full(len(texts), POOLED_SIZE),
        )

    sample = sample_labelled_docs(docs, labels, label_col, id_col, text_col, bound)
    table = sample.select(
        "draw",
        "label",
        map_texts("text", extract_features, "array<double>").alias("pooled"),
    )
    table = table.toArrow().sort_by("draw")
    features = (
        table["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_SIZE)
    )
    targets = table["label"].to_numpy()
    is_held_out = table["draw"].to_numpy() % _CALIBRATION_STRIDE == 0
    network = fit_network(
        features[~is_held_out], targets[~is_held_out], hidden_units, seed
    )
    return QualityModel(
        vectors, network.calibrated(features[is_held_out], targets[is_held_out])
    )
