"""Produce random transactions as input for the balance keeper, in bulk or at a fixed rate.

Records are appended to the end of the topic, so every send creates a new record. A folder sink
identifies a run by its parameters: repeating a run is a no-op, and any other run is appended in
full. A broker cannot detect repeats and receives every bulk run sent to it.
"""

import hashlib
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.domain.transactions import generate_transactions
from logtally.sources.connectors import OutputLog, Sink
from logtally.streaming.stopping import TrackedBatchHandler, stop_between_batches

TRANSACTIONS_LOG = OutputLog(
    "bank_transactions",
    "msg_key string, msg_value string, msg_ts timestamp, seq_no bigint",
    order=("seq_no",),
    is_numbered=True,
)

_RECORD_INTERVAL_MS = 100
_RECORDS_PER_TASK = 5_000_000
_POLL_SECONDS = 0.05


def produce(
    spark: SparkSession,
    count: int,
    customers: Sequence[str],
    start: datetime,
    seed: int,
    sink: Sink,
) -> bool:
    """Publish `count` transactions, 100 ms apart. Return False if the run was already published."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _RECORDS_PER_TASK
    )
    sequence = spark.range(count, numPartitions=num_partitions).toDF("seq_no")
    records = generate_transactions(
        sequence.withColumn("msg_ts", _sequence_timestamp(start)), customers, seed
    )
    run_id = _make_run_id(count, list(customers), start.timestamp(), seed)
    return sink.publish(TRANSACTIONS_LOG, records, 0, run_id)


def start_producing(
    spark: SparkSession,
    records_per_second: int,
    customers: Sequence[str],
    seed: int,
    sink: Sink,
    checkpoint: str,
    *,
    count: int | None = None,
    start: datetime | None = None,
) -> StreamingQuery:
    """Publish a batch of `records_per_second` transactions every second, up to `count` in total.

    Timestamps are the current time, or 100 ms apart from `start`. The query is identified by its
    `checkpoint`: restarting from the same one resumes without data loss or duplicates.
    """
    timestamp = F.current_timestamp() if start is None else _sequence_timestamp(start)
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", records_per_second)
        .load()
    )
    sequence = rate_stream.select(F.col("value").alias("seq_no")).withColumn(
        "msg_ts", timestamp
    )
    if count is not None:
        sequence = sequence.filter(F.col("seq_no") < count)

    def publish_batch(records: DataFrame, batch_id: int) -> None:
        query_id = records.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink.publish(
            TRANSACTIONS_LOG, records, batch_id, _make_run_id(checkpoint, query_id)
        )

    handler = TrackedBatchHandler(publish_batch)
    writer = generate_transactions(sequence, customers, seed).writeStream.foreachBatch(
        handler
    )
    writer = writer.trigger(processingTime="1 second")
    return handler.guard(writer.start(checkpointLocation=checkpoint))


def stop_producing(
    query: StreamingQuery,
    after: int | None = None,
    is_cancelled: Callable[[], bool] = lambda: False,
) -> None:
    """Wait until `query` has sent `after` records across all runs or is cancelled, then stop it."""
    try:
        while not is_cancelled() and (after is None or _records_sent(query) < after):
            if query.awaitTermination(_POLL_SECONDS):
                break
    finally:
        stop_between_batches({query: None})


def _records_sent(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return (
        json.loads(progress.json)["sources"][0]["endOffset"]["offset"]
        if progress
        else 0
    )


def _sequence_timestamp(start: datetime) -> Column:
    if start.tzinfo is None:
        raise ValueError("the start time needs a time zone")
    return F.timestamp_millis(
        F.unix_millis(F.lit(start)) + F.col("seq_no") * _RECORD_INTERVAL_MS
    )


def _make_run_id(*parameters: object) -> str:
    return hashlib.sha256(json.dumps(parameters).encode()).hexdigest()[:32]
