"""Test that downstream jobs can read folder sink outputs as topics."""

from collections import defaultdict

import pytest

from logtally.sources.batch_folder import BatchFolder
from logtally.sources.connectors import FolderSink, OutputLog
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS, RECORD_SCHEMA
from tests.support import (
    write_stream_file,
    create_records_df,
    record,
    collect_sorted_rows,
)

LOG = OutputLog("copies", RECORD_SCHEMA, LOG_ORDER)


def test_each_key_has_one_partition_and_increasing_offsets_across_batches(
    either_spark, tmp_path
):
    sink = FolderSink(str(tmp_path), partitions=3)
    keys = ["hot", "hot", "a", "b", "", None]
    for batch_id, offsets in enumerate((range(300), [], range(300, 420))):
        records = [
            record(offset, str(offset), keys[offset % 6])
            for offset in reversed(offsets)
        ]
        assert sink.publish(LOG, create_records_df(either_spark, records), batch_id)
        assert not sink.publish(LOG, create_records_df(either_spark, records), batch_id)

    rows = collect_sorted_rows(
        sink.source(LOG).read(either_spark),
        *POSITION_COLUMNS,
        "msg_key",
        "msg_value",
        "topic"
    )
    assert len({row[:2] for row in rows}) == len(rows) == 420
    grouped_values = defaultdict(list)
    for partition, _, key, value, topic in rows:
        grouped_values[partition, key, topic].append(int(value))
    assert len(grouped_values) == 5 and all(
        values == sorted(values) for values in grouped_values.values()
    )


def test_publish_appends_after_records_from_other_writers(spark, tmp_path):
    sink = FolderSink(str(tmp_path), partitions=1)
    write_stream_file(tmp_path / LOG.name, record(2**40, "theirs"))
    sink.publish(LOG, create_records_df(spark, [record(0, "ours")]), 0)
    assert collect_sorted_rows(
        sink.source(LOG).read(spark), "log_offset", "msg_value"
    ) == [
        (2**40, "theirs"),
        (2**40 + 1, "ours"),
    ]


def test_readers_ignore_uncommitted_and_conflicting_write_attempts(spark, tmp_path):
    batch_folder = BatchFolder(spark, str(tmp_path / LOG.name))
    _, winning_attempt, losing_attempt = (
        batch_folder.write_attempt(create_records_df(spark, [record(0, value)]), 0)
        for value in ("unfinished", "winner", "loser")
    )
    batch_folder.commit(winning_attempt, None, 0)
    with pytest.raises(RuntimeError, match="another writer"):
        batch_folder.commit(losing_attempt, None, 0, "second")
    assert collect_sorted_rows(
        FolderSink(str(tmp_path)).source(LOG).read(spark), "msg_value"
    ) == [("winner",)]
    assert batch_folder.has(0) and not batch_folder.has(0, "second")
