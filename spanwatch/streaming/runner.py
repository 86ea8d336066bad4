"""Run a `foreachBatch` streaming query with a configurable trigger and timeout."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from spanwatch.storage.table import Table
from spanwatch.storage.warehouse import Warehouse

_POLL_SECONDS = 0.2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and timeout for a streaming query.

    If `every` is unset, the query processes all available data and stops. Otherwise, `every` is
    the processing-time trigger interval. In both modes, the query stops once `timeout` has elapsed.
    """

    every: timedelta | None = None
    timeout: timedelta | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    warehouse: Warehouse,
    name: str,
    source: DataFrame | Table,
    handle_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch of `source` to the handler, resuming from the checkpoint for `name`.

    An in-flight batch always completes before shutdown, so a stop never looks like a failed write.
    A `Table` source is streamed through its journal, so uncommitted writes never reach a batch.
    """
    if isinstance(source, Table):

        def handle_commits(commits_df: DataFrame, batch_id: int) -> None:
            first_commit, last_commit = commits_df.selectExpr(
                "min(number)", "max(number)"
            ).first()
            handle_batch(source.read_since(first_commit - 1, last_commit), batch_id)

        return run_stream(
            warehouse, name, source.stream_write_numbers(), handle_commits, trigger
        )
    stop_event = threading.Event()
    batch_lock = threading.Lock()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            if stop_event.is_set():
                raise InterruptedError(
                    f"Stream {name} is stopping; batch {batch_id} is left"
                )
            handle_batch(batch_df, batch_id)
        log.info("Stream %s has finished batch %d", name, batch_id)

    writer = source.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if trigger.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger.every.total_seconds()} seconds"
        )
    query = writer.option(
        "checkpointLocation", warehouse.path("checkpoints", name)
    ).start()
    start_time = time.monotonic()

    def has_timed_out() -> bool:
        elapsed = timedelta(seconds=time.monotonic() - start_time)
        return trigger.timeout is not None and elapsed >= trigger.timeout

    try:
        while not query.awaitTermination(_POLL_SECONDS) and not has_timed_out():
            pass
    finally:
        stop_event.set()
        with batch_lock:
            pass
        query.stop()
