"""Shared training utilities for the classifiers: bounded sampling of labelled texts and gradient descent."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import select_id_and_text
from riskloom.operators.scopes import is_in_values
from riskloom.session import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total text bytes in a training sample."""

    rows: int = 20_000
    text_bytes: int = 100_000_000


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    limits: SampleLimits,
) -> DataFrame:
    """Sample labelled texts as ``draw, text, label``, selected in order of ``draw`` (the id hash) up to ``limits``.

    Rows with a null id or a label other than 0 or 1 are dropped. Rows are deduplicated by id, keeping the maximum label
    and text. Texts are never truncated: one that exceeds the remaining byte budget is skipped, and smaller ones after
    it can still be included.
    """
    valid_labels = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(label_col).try_cast("int").alias("label"),
    )
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    hashed_df = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sample = select_id_and_text(docs, id_col, text_col).join(
        F.broadcast(hashed_df.orderBy("draw").limit(limits.rows)), "doc_id"
    )
    sample = materialize(
        sample.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )

    remaining_bytes = limits.text_bytes
    skipped_hashes = []
    for id_hash, n_bytes in sorted(
        sample.select("draw", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            skipped_hashes.append(id_hash)
    return sample.filter(~is_in_values("draw", skipped_hashes, "bigint"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, smoothed to stay finite when a class is missing."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def descend(
    grad_fn: Callable[..., list[np.ndarray]],
    params: list[np.ndarray],
    steps: int,
    rate: float,
    non_negative: tuple[int, ...] = (),
) -> list[np.ndarray]:
    """Minimise a loss with Adam and linear learning rate decay.

    Parameters at the indices in ``non_negative`` are clipped to a minimum of 0 after each step.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params, grad_fn(*params), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        for index in non_negative:
            params[index].clip(min=0, out=params[index])
    return params
