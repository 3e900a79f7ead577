"""Graceful shutdown of streaming queries between micro-batches, so no completed work is lost."""

import math
import time
from collections.abc import Callable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.02


class TrackedBatchHandler:
    """A ``foreachBatch`` handler that tracks whether it is currently running.

    Spark does not interrupt Python, so a query is best stopped while its handler is idle.
    """

    def __init__(self, process_batch: Callable[[DataFrame, int], None]):
        self._handle = process_batch
        self.is_at_work = False

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.is_at_work = True
        try:
            self._handle(batch_df, batch_id)
        finally:
            self.is_at_work = False

    def guard(self, query: StreamingQuery) -> StreamingQuery:
        """Register this handler for `query` and return the query."""
        _BATCH_HANDLERS[query] = self
        return query


_BATCH_HANDLERS: WeakKeyDictionary[StreamingQuery, TrackedBatchHandler] = (
    WeakKeyDictionary()
)


def stop_between_batches(timeouts: Mapping[StreamingQuery, float | None]) -> None:
    """Stop each query at the next observed batch boundary, or after its timeout in seconds."""
    start_time = time.monotonic()
    pending = {query: _last_batch_id(query) for query in timeouts}
    while pending:
        for query, initial_batch_id in list(pending.items()):
            status = query.status
            timeout = timeouts[query]
            handler = _BATCH_HANDLERS.get(query)
            is_busy = (
                query.isActive
                and status["isDataAvailable"]
                and status["isTriggerActive"]
            )
            is_committed = not is_busy or _last_batch_id(query) != initial_batch_id
            timed_out = time.monotonic() - start_time >= (
                math.inf if timeout is None else timeout
            )
            if timed_out or (is_committed and not (handler and handler.is_at_work)):
                query.stop()
                del pending[query]
        if pending:
            time.sleep(_POLL_SECONDS)


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress and progress.numInputRows else None
