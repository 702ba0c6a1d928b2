"""Ingest topic messages into the bronze tables."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import messages
from riskloom.operators.keyed import get_max_id, with_new_ids
from riskloom.operators.messages import IGNORED, MESSAGE_KEY_COLUMNS, Route
from riskloom.operators.scopes import Scope, touched_by
from riskloom.session import cached, run_concurrently, passing_stages
from riskloom.sources.folders import (
    discard,
    list_committed_writes,
    write_marker,
    read_marker_note,
    reserve_write_path,
    list_obsolete_paths,
)
from riskloom.sources.schemas import MESSAGE_OUTCOMES, NEWS, QUARANTINE, SCORES
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.progress import (
    DELIVERIES,
    OutcomeCount,
    Totals,
    stage_with_counts,
    with_delivery_metrics,
)
from riskloom.streaming.runner import for_each_batch

_BATCH = "batch"
_CLOSED = "closed"
_COUNTED = "counted"
_SETTLED = "settled"


class BronzeWriter:
    """Writes the first valid message per key across a whole run, and quarantines invalid messages.

    Validated micro-batches are staged in ``staging_path`` and deduplicated once, when ``settle`` commits the run, so
    the result doesn't depend on batch boundaries or order. Rows written by earlier runs are never updated.

    With ``keep_outcomes``, it also records each message's outcome and persists running totals in marker files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staging_path: str,
        routes: Sequence[Route],
        keep_outcomes: bool = False,
    ):
        self._warehouse = warehouse
        self._inbox = staging_path
        self._routes = routes
        self._keep_outcomes = keep_outcomes
        # Per topic: the highest known ID, and the rows that may contain a higher one.
        self._ids: dict[str, tuple[int, DataFrame]] = {}

    def create_tables(self) -> None:
        """Create any missing tables, initializing them from the inputs of the same name."""
        create_tasks = [
            partial(self._warehouse.adopt, route.table) for route in self._routes
        ]
        run_concurrently(
            self._warehouse.spark,
            [*create_tasks, self._warehouse.table(QUARANTINE).create],
        )

    def receive(self, validated_df: DataFrame, batch_id: int) -> None:
        """Stage a validated micro-batch, keeping parsed fields for valid messages and raw values only for rejects."""
        if any(write.endswith(_CLOSED) for write in self._unsettled()):
            # Finish an interrupted commit first, so that it covers exactly the messages it started with.
            self.settle()
        validated_df = validated_df.withColumn(
            "value", F.when(F.col("reason") != IGNORED, F.col("value"))
        )
        with reserve_write_path(
            validated_df.sparkSession, self._inbox, _BATCH
        ) as write_path:
            validated_df.write.parquet(write_path)

    def settle(self) -> None:
        """Commit the staged messages to the bronze or quarantine tables, then clear the staging directory."""
        spark = self._warehouse.spark
        batch_paths = [write for write in self._unsettled() if write.endswith(_BATCH)]
        if not batch_paths:
            return
        write_marker(spark, self._inbox, _CLOSED)
        validated_df = spark.read.parquet(*batch_paths)
        with passing_stages(spark), ExitStack() as cache_stack:
            dedup_tasks = (
                partial(self._new_rows, validated_df, route) for route in self._routes
            )
            message_scope, *deduplicated_dfs = run_concurrently(
                spark,
                [
                    partial(
                        touched_by, validated_df, MESSAGE_KEY_COLUMNS, "arrived_at"
                    ),
                    *dedup_tasks,
                ],
            )
            new_dfs = [cache_stack.enter_context(cached(df)) for df in deduplicated_dfs]
            if self._keep_outcomes:
                # Record outcomes first, or a replay after a crash would classify the newly written rows as duplicates.
                self._record(
                    messages.classify_outcomes(validated_df, new_dfs), message_scope
                )
            write_tasks = [
                partial(self._store, *pair)
                for pair in zip(self._routes, new_dfs, strict=True)
            ]
            run_concurrently(
                spark,
                [*write_tasks, partial(self._quarantine, validated_df, message_scope)],
            )
        write_marker(spark, self._inbox, _SETTLED, self.totals().as_note())
        discard(spark, list_committed_batches(spark, self._inbox))

    def totals(self) -> Totals:
        """Read the cumulative outcome counts from the latest marker."""
        spark = self._warehouse.spark
        markers = [
            write
            for write in list_committed_writes(spark, self._inbox)
            if write.endswith((_COUNTED, _SETTLED))
        ]
        return Totals.from_note(read_marker_note(spark, markers[-1]) if markers else "")

    def _record(self, outcomes_df: DataFrame, message_scope: Scope) -> None:
        """Add the outcomes of previously unseen messages to the totals, then append them to the outcomes table.

        Retries don't double count: the marker guards a crash between the two steps, and after both no message is new.
        """
        table = self._warehouse.table(MESSAGE_OUTCOMES)
        new_outcomes_df, counts = stage_with_counts(
            table.absent(outcomes_df, message_scope)
        )
        if not any(write.endswith(_COUNTED) for write in self._unsettled()):
            totals = self.totals()
            totals.update(counts)
            write_marker(self._warehouse.spark, self._inbox, _COUNTED, totals.as_note())
        table.append(new_outcomes_df)

    def _unsettled(self) -> list[str]:
        newest_first = reversed(
            list_committed_writes(self._warehouse.spark, self._inbox)
        )
        return list(takewhile(lambda write: not write.endswith(_SETTLED), newest_first))

    def _quarantine(self, validated_df: DataFrame, message_scope: Scope) -> None:
        rejected_df = messages.get_rejected_messages(validated_df)
        if not rejected_df.isEmpty():
            self._warehouse.table(QUARANTINE).insert(rejected_df, message_scope)

    def _new_rows(self, validated_df: DataFrame, route: Route) -> DataFrame:
        key_scope = touched_by(
            messages.get_valid_rows(validated_df, route),
            route.table.keys,
            route.table.dated_by,
        )
        return self._warehouse.table(route.table).absent(
            messages.get_first_arrivals(validated_df, route), key_scope
        )

    def _store(self, route: Route, df: DataFrame) -> None:
        if df.isEmpty():
            return
        max_id, candidate_ids_df = self._ids.pop(route.topic, None) or self._ids_in_use(
            route
        )
        max_id = max(max_id, get_max_id(candidate_ids_df))
        stored_df = self._warehouse.table(route.table).append(
            with_new_ids(df, route.table.keys, max_id)
        )
        self._ids[route.topic] = max_id, stored_df

    def _ids_in_use(self, route: Route) -> tuple[int, DataFrame]:
        """Return the last insert's maximum ID and any higher IDs. Parquet statistics let the scan skip the rest."""
        last_insert_max_id = get_max_id(
            self._warehouse.table(route.table).last_insert()
        )
        ids_df = self._warehouse.read(route.table).select("id")
        if route.table == NEWS:
            # An orphaned score may reference a deleted article, whose ID must not be reused for a new one.
            ids_df = ids_df.union(
                self._warehouse.read(SCORES, optional=True).select("news_id")
            )
        return last_insert_max_id, ids_df.filter(F.col("id") > last_insert_max_id)


def list_committed_batches(spark: SparkSession, staging_path: str) -> list[str]:
    """List the staged paths that precede the latest commit marker and will not be read again."""
    commit_markers = [
        write
        for write in list_committed_writes(spark, staging_path)
        if write.endswith(_SETTLED)
    ]
    return list_obsolete_paths(
        spark, staging_path, {write: [write] for write in commit_markers[-1:]}
    )


def ingest(
    warehouse: Warehouse,
    stream_df: DataFrame,
    checkpoint: str,
    routes: Sequence[Route] = messages.ROUTES,
    keep_outcomes: bool = False,
    every: int | None = None,
    on_progress: Callable[[list[OutcomeCount]], None] = lambda report: None,
) -> list[OutcomeCount]:
    """Ingest a message stream into the bronze tables and return the final report of recorded outcomes.

    The backlog is processed as one run, which resumes if interrupted. With ``every``, each later micro-batch is its
    own run. ``on_progress`` is called with the cumulative report after each run.
    """
    writer = BronzeWriter(warehouse, f"{checkpoint}-inbox", routes, keep_outcomes)
    validated_df = with_delivery_metrics(messages.validate_messages(stream_df, routes))
    consume = partial(
        for_each_batch,
        validated_df,
        checkpoint=checkpoint,
        name=f"{DELIVERIES} for {checkpoint}",
    )

    def commit_and_report() -> None:
        writer.settle()
        on_progress(writer.totals().report())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer.receive(batch_df, batch_id)
        commit_and_report()

    run_concurrently(
        warehouse.spark, [writer.create_tables, partial(consume, writer.receive)]
    )
    commit_and_report()
    if every:
        consume(process_batch, every=every)
    return writer.totals().report()
