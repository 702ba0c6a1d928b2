"""Message outcome counts for a running consumer, collected as observed metrics without extra Spark jobs."""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Condition
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import listener

from riskloom.operators.messages import IGNORED, REJECTION_REASONS, ROUTES
from riskloom.session import materialize

OTHER_TOPICS = "other"
# Observation name for the delivery counts in each micro-batch's progress, available to any listener on the session.
DELIVERIES = "riskloom_deliveries"

_LISTENER_TIMEOUT_SECONDS = 30


class OutcomeCount(NamedTuple):
    """The message count for a topic and outcome, and its share of the topic's total."""

    topic: str
    outcome: str
    messages: int
    share: float | None


OUTCOME_COUNT_SCHEMA = "topic string, outcome string, messages bigint, share double"


class Totals(Counter):
    """Distinct message counts keyed by ``topic/outcome``."""

    @classmethod
    def from_note(cls, payload: str) -> "Totals":
        """Deserialize totals from JSON. An empty string gives empty totals."""
        return cls(json.loads(payload or "{}"))

    def as_note(self) -> str:
        """Serialize the totals to JSON."""
        return json.dumps(self)

    def report(self) -> list[OutcomeCount]:
        """Return one row per topic and outcome, including zero counts."""
        counts = {
            pair: self["/".join(pair)]
            for pair in _topic_outcome_pairs("stored", "duplicate")
        }
        topic_totals = Counter()
        for (topic, _), count in counts.items():
            topic_totals[topic] += count
        return [
            OutcomeCount(
                topic,
                outcome,
                count,
                count / topic_totals[topic] if topic_totals[topic] else None,
            )
            for (topic, outcome), count in counts.items()
        ]


def stage_with_counts(outcomes_df: DataFrame) -> tuple[DataFrame, Mapping[str, int]]:
    """Materialize the rows and count them by ``topic`` and ``outcome`` in the same pass.

    Metrics are collected in the write tasks, where Spark counts one attempt per task, so retries don't inflate them.
    """
    observation = Observation()
    staged_df = materialize(
        outcomes_df.observe(
            observation, *_build_count_columns(F.col("outcome"), "stored", "duplicate")
        )
    )
    return staged_df, observation.get


def with_delivery_metrics(validated_df: DataFrame) -> DataFrame:
    """Add observed metrics that count each micro-batch's messages by topic and reason, including redeliveries."""
    return validated_df.observe(
        DELIVERIES, *_build_count_columns(F.coalesce("reason", F.lit("valid")), "valid")
    )


class DeliveryListener(listener.StreamingQueryListener):
    """Passes each micro-batch's ID and delivery counts to a callback, without waiting for the run to commit."""

    def __init__(self, callback: Callable[[int, Mapping[str, int]], None]):
        self._handle = callback
        self._running = set()
        self._change = Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if (event.name or "").startswith(DELIVERIES):
            self._running.add(event.runId)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        if counts := event.progress.observedMetrics.get(DELIVERIES):
            self._handle(
                event.progress.batchId,
                {metric: count for metric, count in counts.asDict().items() if count},
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._change:
            self._running.discard(event.runId)
            self._change.notify_all()

    @contextmanager
    def listening(self, spark: SparkSession) -> Iterator[None]:
        """Register the listener for a ``with`` block, waiting for pending events before removing it."""
        spark.streams.addListener(self)
        try:
            yield
            with self._change:
                self._change.wait_for(
                    lambda: not self._running, _LISTENER_TIMEOUT_SECONDS
                )
        finally:
            spark.streams.removeListener(self)


def _topic_outcome_pairs(*valid_outcomes: str) -> list[tuple[str, str]]:
    routed_pairs = [
        (route.topic, outcome)
        for route in ROUTES
        for outcome in (*valid_outcomes, *REJECTION_REASONS)
    ]
    return [*routed_pairs, (OTHER_TOPICS, IGNORED)]


def _build_count_columns(outcome: Column, *valid_outcomes: str) -> list[Column]:
    metric_key = F.concat_ws(
        "/", F.when(outcome == IGNORED, OTHER_TOPICS).otherwise(F.col("topic")), outcome
    )
    return [
        F.count_if(metric_key == name).alias(name)
        for name in map("/".join, _topic_outcome_pairs(*valid_outcomes))
    ]
