import json
import time
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtally.domain.transactions import generate_transactions, parse_transactions
from logtally.jobs.producer import (
    TRANSACTIONS_LOG,
    produce,
    start_producing,
    stop_producing,
)
from logtally.plans import bank
from logtally.sources.connectors import FolderSink
from logtally.sources.records import read_archive
from tests.support import START, collect_sorted_rows


def test_generated_records_have_expected_format_and_uniform_amounts(
    spark, usual_archive
):
    rows = collect_sorted_rows(bank.txn_generate(spark, usual_archive))
    assert len(rows) == read_archive(spark, usual_archive, bank.TRANSACTIONS).count()
    for i, (seq_no, key, txn_time, amount, value) in enumerate(rows):
        iso_time = (
            txn_time.isoformat(timespec="milliseconds")[:-6].removesuffix(".000") + "Z"
        )
        fields = {"name": key, "amount": amount, "time": iso_time}
        assert (seq_no, key) == (i, bank.GENERATED_CUSTOMERS[i % 3])
        assert txn_time == bank.GENERATED_FROM + i * timedelta(milliseconds=100)
        assert value == json.dumps(fields, separators=(",", ":"))

    amounts = [row[3] for row in rows]
    last_digit_pairs = [
        a % 10 * 10 + b % 10 for a, b in zip(amounts[::2], amounts[1::2])
    ]
    for samples in (amounts, last_digit_pairs):
        counts, expected = Counter(samples), len(samples) / 100
        assert set(counts) == set(range(100))
        # The 99.9th percentile of the chi-squared distribution with 99 degrees of freedom.
        assert sum((n - expected) ** 2 / expected for n in counts.values()) < 148.2


def test_amounts_depend_on_seed_but_not_partitioning(spark):
    def generate(seed, num_partitions):
        sequence_df = spark.range(100, numPartitions=num_partitions).toDF("seq_no")
        return collect_sorted_rows(
            generate_transactions(
                sequence_df.withColumn("msg_ts", F.lit(START)), "a", seed
            )
        )

    assert (
        generate(1, num_partitions=1)
        == generate(1, num_partitions=5)
        != generate(2, num_partitions=1)
    )


def test_produce_is_idempotent(spark, tmp_path):
    sink = FolderSink(str(tmp_path))
    assert [produce(spark, 10, ["ada", "bo"], START, 1, sink) for _ in range(2)] == [
        True,
        False,
    ]
    assert sink.read(spark, TRANSACTIONS_LOG).count() == 10
    with pytest.raises(ValueError, match="time zone"):
        produce(spark, 10, ["ada"], START.replace(tzinfo=None), 1, sink)


def test_distinct_runs_and_resumed_stream_append_all_records_at_new_offsets(
    spark, tmp_path
):
    sink = FolderSink(str(tmp_path / "output"))
    runs = [
        (10, ["ada"], START, 1),
        (50, ["ada", "bo"], START, 2),
        (10, ["ada"], START, 1),
    ]
    assert [produce(spark, *run, sink) for run in runs] == [True, True, False]
    for stop_after in (4, 11):
        query = start_producing(
            spark, 4, ["ada"], 1, sink, str(tmp_path / "flow"), count=11
        )
        stop_producing(query, after=stop_after)
    positions = collect_sorted_rows(
        sink.source(TRANSACTIONS_LOG).read(spark), "partition_no", "log_offset"
    )
    assert len(set(positions)) == len(positions) == 10 + 50 + 11


def test_streaming_producer_uses_current_timestamps(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "output"))
    deadline = time.monotonic() + 60
    query = start_producing(spark, 50, ["ada"], 1, sink, str(tmp_path / "checkpoint"))
    while sink.read(spark, TRANSACTIONS_LOG).isEmpty() and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    rows = collect_sorted_rows(
        parse_transactions(sink.read(spark, TRANSACTIONS_LOG)), "status", "txn_time"
    )
    assert {status for status, _ in rows} == {"ok"}
    assert all(
        abs(datetime.now(UTC) - txn_time) < timedelta(minutes=2) for _, txn_time in rows
    )
