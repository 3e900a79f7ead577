"""Tests for streaming application guarantees: identity, graceful shutdown and exactly-once output."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from logtally.jobs.color_counter import ColorChangelog, ColorCounter
from logtally.jobs.user_table import CityCounter, UserTableKeeper
from logtally.jobs.word_counter import TOTALS_LOG, WordCounter
from logtally.sources.connectors import FolderSink, OutputLog
from logtally.sources.records import RECORD_SCHEMA
from logtally.streaming.application import (
    AlreadyRunningError,
    Application,
    running,
    serve,
)
from logtally.streaming.redeliveries import deduplicate_records
from logtally.streaming.replay import InPlaceSource, in_any_order, replay, run_replayed
from tests.support import (
    START,
    write_stream_file,
    create_records_df,
    record,
    collect_sorted_rows,
    write_rows,
)

ECHO_LOG = OutputLog("echo", RECORD_SCHEMA)


class EchoApplication(Application):
    """Test application that deduplicates input records and publishes them unchanged."""

    job = "echo"
    input_names = ("records",)

    def _start_queries(self):
        records = self._records("records")
        deduplicated_df = deduplicate_records(records, *records.columns)
        self._each_batch(
            "echo", deduplicated_df, lambda batch: batch.publish(ECHO_LOG, batch.rows)
        )

    def published(self, *columns):
        return collect_sorted_rows(self.output.read(self.spark, ECHO_LOG), *columns)


def test_deduplicates_redeliveries_in_any_order_and_across_restarts(
    spark, deploy, tmp_path
):
    offsets = [5, 5 + 2**16, 2**16 - 1, 2**62, -1]
    initial_records = [
        record(offset, None if offset == 5 else "v") for offset in offsets
    ]
    late_records = [
        record(4, "an earlier offset"),
        record(2**62 + 1, "an offset that no double can hold"),
        record(5, "another partition", partition=1),
        record(5, "another topic", topic="other", time=START.replace(year=9999)),
    ]
    app = deploy(EchoApplication)
    for batch in (initial_records, late_records + initial_records):
        write_stream_file(tmp_path / "records", *batch * 2)
        write_stream_file(tmp_path / "records", *batch)
        app.run()
    expected_df = create_records_df(spark, initial_records + late_records)
    assert app.published(*expected_df.columns) == collect_sorted_rows(expected_df)


@pytest.fixture(params=["before_output", "after_output"])
def run_and_fail(request, monkeypatch):
    """Return an application runner that injects a failure just before or after a batch is published."""
    original_publish = FolderSink.publish

    def publish_with_failure(*args):
        if request.param == "after_output":
            original_publish(*args)
        raise OSError("lost the cluster")

    def run(app):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(FolderSink, "publish", publish_with_failure)
            app.run()

    return run


def test_retried_batch_updates_state_store_exactly_once(
    spark, deploy, tmp_path, run_and_fail
):
    app = deploy(WordCounter)
    write_stream_file(tmp_path / "lines", record(0, "a b a"))
    run_and_fail(app)
    write_stream_file(tmp_path / "lines", record(0, "a b a"), record(1, "a"))
    app.run()
    assert collect_sorted_rows(app.totals(), "word", "occurrences") == [
        ("a", 3),
        ("b", 1),
    ]
    assert app.output.read(spark, TOTALS_LOG).count() == 3


def test_retried_batch_updates_stored_tables_exactly_once(
    deploy, tmp_path, run_and_fail
):
    app = deploy(ColorChangelog)
    write_stream_file(tmp_path / "votes", record(0, "ada,red"))
    app.run()
    write_stream_file(tmp_path / "votes", record(1, "ada,blue"))
    run_and_fail(app)
    write_stream_file(tmp_path / "votes", record(2, "bo,blue"))
    app.run()

    steps = collect_sorted_rows(
        app.steps(), "log_offset", "step_no", "color", "n_users"
    )
    assert steps == [
        (0, 1, "red", 1),
        (1, 0, "red", 0),
        (1, 1, "blue", 1),
        (2, 1, "blue", 2),
    ]


def test_retried_tasks_do_not_lose_or_duplicate_records(deploy, tmp_path, monkeypatch):
    app = deploy(EchoApplication)
    original_publish = FolderSink.publish

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    def publish_with_task_failure(sink, log, records, batch_id):
        return original_publish(
            sink, log, records.mapInArrow(fail_first_attempt, records.schema), batch_id
        )

    monkeypatch.setattr(FolderSink, "publish", publish_with_task_failure)
    for offsets in (range(5), range(3, 8)):
        write_stream_file(
            tmp_path / "records", *(record(offset, "v") for offset in offsets)
        )
        app.run()
    assert app.published("log_offset") == [(offset,) for offset in range(8)]


def test_reprocessing_completed_batch_is_idempotent(spark, deploy, tmp_path):
    app = deploy(WordCounter)
    write_stream_file(tmp_path / "lines", record(0, "a b a"))
    app.run()
    for commit_file in Path(app.checkpoint("totals"), "commits").iterdir():
        commit_file.unlink()
    write_stream_file(tmp_path / "lines", record(0, "a b a"), record(1, "a"))
    app.run()
    assert collect_sorted_rows(app.totals(), "word", "occurrences") == [
        ("a", 3),
        ("b", 1),
    ]
    assert app.output.read(spark, TOTALS_LOG).count() == 3


def test_restart_without_new_input_publishes_nothing_but_reset_replays(
    spark, deploy, tmp_path
):
    app = deploy(EchoApplication)
    write_stream_file(tmp_path / "records", record(0, "v"))
    app.run()
    app.run()
    first_output = app.output
    assert app.published("commit_no") == [(0,)]

    app.reset()
    assert app.published() == []
    app.run()
    assert (
        app.published() == collect_sorted_rows(first_output.read(spark, ECHO_LOG)) != []
    )


def test_application_id_is_exclusive_to_one_job_and_one_active_run(deploy):
    app = deploy(UserTableKeeper, until_caught_up=False)
    with pytest.raises(ValueError, match="more than one job"), running(
        app, deploy(EchoApplication)
    ):
        pass
    with running(app):
        for operation in (deploy(UserTableKeeper).start, app.reset):
            with pytest.raises(ValueError, match="is running"):
                operation()
    with pytest.raises(ValueError, match="belongs to the job user_table"):
        deploy(CityCounter).start()


def test_rejects_invalid_settings(spark, deploy):
    with pytest.raises(ValueError, match="cannot name a folder"):
        deploy(EchoApplication, app_id="../elsewhere")
    with pytest.raises(ValueError, match="needs the inputs lines"):
        WordCounter(spark, deploy(EchoApplication).settings)


def test_rejects_existing_output_without_matching_state(spark, deploy):
    app = deploy(EchoApplication)
    app.output.publish(ECHO_LOG, create_records_df(spark, [record(0, "v")]), batch_id=0)
    with pytest.raises(ValueError, match="output that its state does not know"):
        app.start()


def test_serve_exits_on_external_stop_request(deploy):
    app = deploy(UserTableKeeper, until_caught_up=False)
    has_started = Event()
    shutdown = Event()
    app.request_stop()
    with ThreadPoolExecutor() as pool:
        try:
            serve_future = pool.submit(serve, [app], shutdown, has_started.set, 0.05)
            assert has_started.wait(60)
            assert app.queries["users"].isActive
            deploy(UserTableKeeper).request_stop()
            serve_future.result(60)
        finally:
            shutdown.set()


def test_serve_stops_all_applications_on_failure(spark, deploy, tmp_path):
    healthy_app = deploy(UserTableKeeper, "healthy", False)
    failing_app = deploy(EchoApplication, "failing", False)
    (tmp_path / "records" / "broken.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        serve([healthy_app, failing_app], Event(), poll_seconds=0.05)
    assert not spark.streams.active


def test_run_preserves_session_config(spark, deploy):
    original_conf = spark.conf.getAll
    deploy(EchoApplication).run()
    assert spark.conf.getAll == original_conf


def test_progress_reports_input_rows_delay_and_state_rows_per_batch(
    spark, deploy, tmp_path
):
    app = deploy(EchoApplication, until_caught_up=False)
    with running(app):
        for partition, count in enumerate((3, 1)):
            write_stream_file(
                tmp_path / "records",
                *(record(offset, "v", None, partition) for offset in range(count)),
            )
            app.drain()
        progress_df = app.progress()
    batches = collect_sorted_rows(
        progress_df, "app_id", "is_active", "batch_id", "input_rows", "state_rows"
    )
    assert batches == [("app", True, 0, 3, 3), ("app", True, 1, 1, 4)]
    for started_at, delay_ms in collect_sorted_rows(
        progress_df, "started_at", "delay_ms"
    ):
        assert delay_ms / 1000 == pytest.approx(
            (started_at - START).total_seconds(), abs=120
        )


def test_replay_delivers_all_records_in_offset_order(spark):
    session = spark.newSession()
    session.conf.set("spark.logtally.batchBytes", 5_000)
    records = [
        record(i // 2 * 1_000, "v", partition=i % 2) for i in reversed(range(200))
    ]
    with replay(session, records=create_records_df(session, records)) as replayer:
        app = EchoApplication(session, replayer.settings("echo"))
        replayer.play(app)
    batch_ids = [batch_id for _, batch_id in app.published("log_offset", "commit_no")]
    assert (
        len(batch_ids) == 200
        and batch_ids == sorted(batch_ids)
        and len(set(batch_ids)) > 3
    )


def test_multi_file_archive_is_streamed_in_place_in_multiple_batches(spark, tmp_path):
    records_df = create_records_df(
        spark, (record(offset, "v", partition=offset % 6) for offset in range(12))
    )
    records_df.repartition(6).write.partitionBy("partition_no").parquet(
        str(tmp_path / "log.parquet")
    )
    source = in_any_order(spark, str(tmp_path), "log")
    assert isinstance(source, InPlaceSource)
    app = run_replayed(EchoApplication, spark, records=source)
    assert app.published(*records_df.columns) == collect_sorted_rows(records_df)
    assert len(set(app.published("commit_no"))) >= 3
    first_run_id, *later_run_ids = (
        run_id
        for _, run_id in collect_sorted_rows(app.progress(), "batch_id", "run_id")
    )
    assert later_run_ids and first_run_id not in later_run_ids


def test_oversized_file_is_split_and_every_batch_is_reported(spark, tmp_path):
    session = spark.newSession()
    write_rows(
        tmp_path / "log.parquet",
        [record(offset, f"value {offset}") for offset in range(400)],
    )
    session.conf.set(
        "spark.logtally.batchBytes", (tmp_path / "log.parquet").stat().st_size // 5
    )
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 3)
    app = run_replayed(
        EchoApplication, session, records=in_any_order(session, str(tmp_path), "log")
    )
    batches = collect_sorted_rows(app.progress(), "run_id", "input_rows")
    assert (
        len(batches) >= 5 and len({run_id for run_id, n_rows in batches if n_rows}) == 2
    )
    assert sum(n_rows for _, n_rows in batches) == len(app.published()) == 400


def test_deduplication_plan_has_no_python_udfs(deploy, tmp_path, capsys):
    app = deploy(ColorCounter, until_caught_up=False)
    write_stream_file(tmp_path / "votes", record(0, "ada,red"))
    with running(app):
        app.drain()
        app.queries["counts"].explain()
    physical_plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in physical_plan and "StateStoreSave" in physical_plan
    assert not re.search("EvalPython|InPandas|InArrow", physical_plan)


def test_stop_waits_for_in_flight_batch(deploy, tmp_path, monkeypatch):
    app = deploy(EchoApplication, until_caught_up=False)
    original_publish = FolderSink.publish
    publish_started = Event()

    def publish_with_delay(*args):
        publish_started.set()
        time.sleep(2)
        return original_publish(*args)

    monkeypatch.setattr(FolderSink, "publish", publish_with_delay)
    write_stream_file(tmp_path / "records", record(0, "v"))
    with running(app):
        assert publish_started.wait(60)
    assert collect_sorted_rows(app.progress(), "input_rows") == [(1,)]


def test_standby_takes_over_only_after_owner_lease_expires(spark, deploy, tmp_path):
    settings = replace(
        deploy(EchoApplication, until_caught_up=False).settings, lease_seconds=2
    )
    owner = EchoApplication(spark, settings)
    standby = EchoApplication(spark.newSession(), settings)
    write_stream_file(tmp_path / "records", record(0, "old"))
    with running(owner):
        owner.drain()
        time.sleep(2 * settings.lease_seconds)
        files_before = set(tmp_path.rglob("*"))
        for operation in (standby.start, standby.reset):
            with pytest.raises(AlreadyRunningError):
                operation()
        assert set(tmp_path.rglob("*")) == files_before

        owner.queries["echo"].stop()
        write_stream_file(tmp_path / "records", record(0, "old"), record(1, "new"))
        with running(standby, stand_by=True):
            standby.drain()
            owner.stop()
            with pytest.raises(AlreadyRunningError):
                owner.start()
    assert standby.published("msg_value") == [("new",), ("old",)]


def test_fenced_owner_cannot_publish(deploy, tmp_path):
    app = deploy(EchoApplication, until_caught_up=False)
    with running(app), pytest.raises(StreamingQueryException, match="taken over"):
        (tmp_path / "state" / "app" / "_owners" / "000000002").touch()
        write_stream_file(tmp_path / "records", record(0, "v"))
        app.drain()
    assert app.published() == []
