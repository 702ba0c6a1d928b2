"""Convert the logits of a three-class text model to probabilities and a predicted label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment classes and their probability columns, in tie-breaking order.
CLASSES = ("Negative", "Neutral", "Positive")
PROBABILITIES = ("negative_prob", "neutral_prob", "positive_prob")


def class_probabilities(
    logits: Column, class_order: Sequence[str] = CLASSES
) -> dict[str, Column]:
    """Return the softmax of a logit array ordered by ``class_order``, keyed by probability column name."""
    labels = [name.capitalize() for name in class_order]
    if sorted(labels) != list(CLASSES):
        raise ValueError(
            f"class order must arrange {CLASSES}, got {tuple(class_order)}"
        )
    max_logit = F.array_max(logits)
    exp_logits = [F.exp(logits[labels.index(name)] - max_logit) for name in CLASSES]
    total = exp_logits[0] + exp_logits[1] + exp_logits[2]
    return {
        name: exp_logit / total
        for name, exp_logit in zip(PROBABILITIES, exp_logits, strict=True)
    }


def most_likely_class() -> Column:
    """Return the class with the highest probability, or null if the probability columns are null."""
    max_prob = F.greatest(*PROBABILITIES)
    pairs = zip(PROBABILITIES, CLASSES, strict=True)
    return F.coalesce(
        *(F.when(F.col(prob_col) == max_prob, label) for prob_col, label in pairs)
    )
