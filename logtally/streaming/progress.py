"""Progress monitoring: write each batch's metrics to the shared folder when it completes."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from threading import Condition

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logtally.sources.files import exists, write_text

PROGRESS_SCHEMA = """
    app_id string, job string, query_name string, run_id string, sources string,
    stateful_operators string, batch_id bigint, started_at timestamp, input_rows bigint,
    input_rows_per_second double, processed_rows_per_second double, duration_ms bigint,
    delay_ms bigint, state_rows bigint, state_bytes bigint
"""

# Spark drops listener events when its queue overflows, so waiting for one needs a timeout.
_EVENT_SECONDS = 60


class ProgressRecorder(StreamingQueryListener):
    """Writes a JSON progress record for each batch of an application and notifies `observers`."""

    def __init__(
        self,
        spark: SparkSession,
        app_id: str,
        job: str,
        folder: str,
        observers: Sequence[Callable[[dict], None]],
    ):
        self._session = spark
        self._identity = {"app_id": app_id, "job": job}
        self._folder = folder
        self._observers = observers
        self._last_recorded: dict[str, int] = {}
        self._has_recorded = Condition()

    def wait_for(self, queries: Iterable[StreamingQuery]) -> None:
        """Block until the queries' completed batches are recorded, or the wait times out."""
        completed = [
            progress
            for query in queries
            if (progress := query.lastProgress) and _was_executed(progress)
        ]

        def all_recorded() -> bool:
            return all(
                self._last_recorded.get(p.name, -1) >= p.batchId for p in completed
            )

        with self._has_recorded:
            self._has_recorded.wait_for(all_recorded, _EVENT_SECONDS)

    def onQueryProgress(self, event) -> None:
        """Record a batch's progress if it belongs to this application."""
        progress = event.progress
        app_id, _, query_name = (progress.name or "").partition("/")
        if app_id != self._identity["app_id"] or not _was_executed(progress):
            return
        record = (
            self._identity | {"query_name": query_name} | _summarize_progress(progress)
        )
        path = f"{self._folder}/{query_name}/{progress.batchId // 1000}/{progress.batchId}.json"
        if not exists(self._session, path):
            write_text(self._session, path, json.dumps(record))
        for observer in self._observers:
            observer(record)
        with self._has_recorded:
            self._last_recorded[progress.name] = progress.batchId
            self._has_recorded.notify_all()

    def onQueryStarted(self, event) -> None:
        """Ignore query start events."""

    def onQueryTerminated(self, event) -> None:
        """Ignore query termination events."""


def _was_executed(progress: StreamingQueryProgress) -> bool:
    return "addBatch" in progress.durationMs


def _summarize_progress(progress: StreamingQueryProgress) -> dict:
    duration_ms = progress.durationMs["triggerExecution"]
    end_ms = (
        int(datetime.fromisoformat(progress.timestamp).timestamp() * 1000) + duration_ms
    )
    input_metrics = progress.observedMetrics.values()
    operators = progress.stateOperators
    # Spark's built-in metrics include changelog rows and count an input once per scan.
    n_records = (
        sum(m.n_records for m in input_metrics)
        if input_metrics
        else progress.numInputRows
    )
    input_ratio = n_records / max(progress.numInputRows, 1)
    delays_ms = [end_ms - m.newest_ms for m in input_metrics if m.newest_ms is not None]
    return {
        "run_id": str(progress.runId),
        "sources": ", ".join(source.description for source in progress.sources),
        "stateful_operators": ", ".join(
            operator.operatorName for operator in operators
        ),
        "batch_id": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": n_records,
        "input_rows_per_second": input_ratio * progress.inputRowsPerSecond,
        "processed_rows_per_second": input_ratio * progress.processedRowsPerSecond,
        "duration_ms": duration_ms,
        "delay_ms": min(delays_ms, default=None),
        "state_rows": sum(operator.numRowsTotal for operator in operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in operators),
    }
