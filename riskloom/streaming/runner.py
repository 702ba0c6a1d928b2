"""Run a streaming query until all available input is processed, or indefinitely."""

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from riskloom.session import ADAPTIVE_SETTINGS, passing_stages

log = logging.getLogger(__name__)

_MAX_BACKOFF_SECONDS = 60


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: int | None = None,
    name: str | None = None,
) -> None:
    """Call ``handle``, which must be idempotent, with each micro-batch and its ID, then clean up any data it staged.

    Returns once all available input is processed. With ``every``, triggers at that interval in seconds until the
    query is stopped, and restarts from the checkpoint after a failure.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this doesn't affect the caller's configuration.
        for key, value in ADAPTIVE_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        with passing_stages(batch_df.sparkSession):
            handle(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
    )
    while True:
        query = writer.start(queryName=name)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if not every:
                raise
            log.exception("The stream failed and will resume from %s", checkpoint)
            time.sleep(min(every, _MAX_BACKOFF_SECONDS))
        finally:
            query.stop()
