"""Streaming application framework: application ids, lifecycle and exactly-once batch processing.

An application consists of one or more streaming queries. All its data is stored under its id::

    <state>/<app id>/<generation>/<query>/checkpoint     Spark's offsets and state
    <state>/<app id>/<generation>/<query>/tables         an externally readable `Store`
    <state>/<app id>/<generation>/<query>/changelog      changelog of the query's state table
    <state>/<app id>/<generation>/_progress              per-batch progress metrics
    <output>/<app id>/<generation>/<log>                 output logs, when using a folder sink

A reset starts a new generation and leaves earlier ones readable. Among the processes that share
a state folder, only one can hold the lease on an application id at a time.
"""

import copy
import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Event, Lock
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtally.operators.keyed import Combine
from logtally.sources.batch_folder import BatchFolder
from logtally.sources.connectors import OutputLog, Sink, Source
from logtally.sources.files import create_marker, get_max_name, make_folder
from logtally.sources.store import Commit, Store
from logtally.streaming.keyed_state import Known, StateLookup
from logtally.streaming.lease import Lease
from logtally.streaming.progress import PROGRESS_SCHEMA, ProgressRecorder
from logtally.streaming.stopping import TrackedBatchHandler, stop_between_batches

_STANDBY_POLL_SECONDS = 0.5
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# RocksDB state store with changelog checkpointing, unless overridden in the session config.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Held while the session config is temporarily overridden to start a query.
_START_LOCK = Lock()


class AlreadyRunningError(ValueError):
    """Raised when this process or another already holds the lease on an application id."""


@dataclass(frozen=True)
class Settings:
    """Application configuration: id, sources, sink and state location.

    With `until_caught_up`, the application processes the available input and exits; otherwise it
    triggers a batch every `interval`. `partitions` overrides the session's shuffle partition count.
    For Spark-managed state, that count is fixed on the first start.

    Stopping waits for the running batch, up to `stop_seconds` if set. If the process dies, another
    can take over the id after `lease_seconds`.
    """

    app_id: str
    inputs: Mapping[str, Source]
    output: Sink
    state: str
    until_caught_up: bool = False
    interval: str = "0 seconds"
    partitions: int | None = None
    stop_seconds: float | None = None
    lease_seconds: float = 60

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.app_id):
            raise ValueError(f"{self.app_id!r} cannot name a folder or a topic")


@dataclass
class Batch:
    """Micro-batch context: input rows, the query's tables as of the previous batch, and outputs.

    `known` holds the state rows requested by the query's `StateLookup`, if it has one.
    """

    rows: DataFrame
    commit: Commit
    known: Known | None
    _sink: Sink
    _changelog: BatchFolder
    _cleanup: ExitStack

    @property
    def stored(self) -> Store:
        """A snapshot of the tables before this batch's writes."""
        return self.commit.store

    def publish(self, log: OutputLog, records_df: DataFrame) -> None:
        """Publish this batch's records to an output log."""
        if not self._sink.publish(log, records_df, self.commit.version):
            _advance_state(self.rows)

    def remember(self, df: DataFrame) -> DataFrame:
        """Upsert rows into the query's state table, once per batch, and read them back."""
        changelog = self._changelog
        batch_id = self.commit.version
        last_commit = changelog.last()
        if last_commit and last_commit.batch_id == batch_id:
            folder = last_commit.folder
        else:
            folder = changelog.commit(
                changelog.write_attempt(df, batch_id), last_commit, batch_id
            )
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    def merge(self, updates_df: DataFrame, combine: Combine) -> DataFrame:
        """Merge updates, one per key, into the `known` state rows; see `Table.changes`."""
        return self.remember(
            self.known.table.changes(self.known.rows, updates_df, combine)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()


class Application(ABC):
    """A streaming job that can be started, stopped, resumed and reset."""

    job: ClassVar[str]
    input_names: ClassVar[tuple[str, ...]]
    output_logs: ClassVar[tuple[OutputLog, ...]] = ()

    def __init__(self, spark: SparkSession, settings: Settings):
        missing_inputs = [
            name for name in self.input_names if name not in settings.inputs
        ]
        if missing_inputs:
            raise ValueError(f"{self.job} needs the inputs {', '.join(missing_inputs)}")
        self.spark = spark
        self.settings = settings
        # All (name, query) pairs since the last start. A name repeats if its query was restarted.
        self.started: list[tuple[str, StreamingQuery]] = []
        # Callbacks that receive the progress record of each completed batch; see `progress`.
        self.observers: list[Callable[[dict], None]] = []
        self._lease: Lease | None = None
        self._recorder: ProgressRecorder | None = None
        self._while_running = ExitStack()
        self._is_starting = False
        self._stop_requests_at_start = 0

    @abstractmethod
    def _start_queries(self) -> None:
        """Start the job's queries using `_each_batch` or `_start`."""

    @property
    def queries(self) -> dict[str, StreamingQuery]:
        """The most recently started query for each name."""
        return dict(self.started)

    def with_inputs(self, inputs: Mapping[str, Source]) -> Self:
        """Return a copy with the same id and state that reads from different sources."""
        app_copy = copy.copy(self)
        app_copy.settings = replace(self.settings, inputs=inputs)
        return app_copy

    def start(self, stand_by: bool = False) -> None:
        """Start from the earliest record, or resume where the last run stopped.

        If the id is already leased, raise `AlreadyRunningError`, or wait if `stand_by` is set.
        """
        if not self._is_alive():
            self._while_running.close()
        with ExitStack() as stack, self._starting():
            self._lease = stack.enter_context(self._owned_id(stand_by))
            self.started, self._stop_requests_at_start = [], self._stop_requests()
            for log in self.output_logs:
                self.output.prepare(self.spark, log)
            self._recorder = ProgressRecorder(
                self.spark,
                self.settings.app_id,
                self.job,
                self._progress_folder(),
                self.observers,
            )
            self.spark.streams.addListener(self._recorder)
            stack.callback(self.spark.streams.removeListener, self._recorder)
            stack.callback(
                lambda: self._recorder.wait_for(query for _, query in self.started)
            )
            stack.callback(
                lambda: stop_between_batches(dict.fromkeys(self.queries.values(), 0))
            )
            self._start_queries()
            self._while_running = stack.pop_all()

    def drain(self) -> None:
        """Block until all available input is processed; raise if a query has failed."""
        for query in self.queries.values():
            if self.settings.until_caught_up:
                query.awaitTermination()
            else:
                query.processAllAvailable()

    def stop(self) -> None:
        """Stop gracefully after running batches finish. An interrupted batch reruns on restart."""
        _stop_applications([self])

    def run(self) -> None:
        """Start, process all available input, and stop."""
        run_applications(self)

    def request_stop(self) -> None:
        """Signal the process running this application to stop it. Later starts are not affected."""
        create_marker(
            self.spark, f"{self._home()}/_stop_requests/{self._stop_requests() + 1:06d}"
        )

    @property
    def is_stop_requested(self) -> bool:
        """Whether any process has called `request_stop` since the last start."""
        return self._stop_requests() > self._stop_requests_at_start

    def reset(self) -> None:
        """Make the next start replay from the earliest record with empty state."""
        with self._owned_id():
            self._begin_generation(self._generation_no() + 1)

    def progress(self) -> DataFrame:
        """Return one row of metrics per query and batch in this generation, across all runs.

        ``delay_ms`` is the age of the batch's newest record when the batch ended. ``state_rows``
        and ``state_bytes`` give the size of Spark's state store. ``is_active`` indicates whether
        the run that produced the batch is still active in this session.
        """
        if self._recorder:
            self._recorder.wait_for(query for _, query in self.started)
        reader = self.spark.read.schema(PROGRESS_SCHEMA)
        progress_df = reader.json(self._progress_folder(), recursiveFileLookup=True)
        active_run_ids = [query.runId for query in self.spark.streams.active]
        return progress_df.withColumn("is_active", F.col("run_id").isin(active_run_ids))

    @property
    def output(self) -> Sink:
        """The sink for the current generation."""
        return self._output_of(self._generation_no())

    def store(self, query_name: str) -> Store:
        """Return a query's table store, which any process can read while the query runs."""
        return Store(self.spark, f"{self._query_folder(query_name)}/tables")

    def checkpoint(self, query_name: str) -> str:
        """Return a query's checkpoint location."""
        return f"{self._query_folder(query_name)}/checkpoint"

    def changelog(self, query_name: str) -> BatchFolder:
        """Return the changelog of a query's state table."""
        return BatchFolder(self.spark, f"{self._query_folder(query_name)}/changelog")

    def _records(self, input_name: str) -> DataFrame:
        """Read an input stream, observing each batch's record count and latest timestamp."""
        max_timestamp = F.max(F.unix_millis("msg_ts")).alias("newest_ms")
        records_df = self.settings.inputs[input_name].records(self.spark)
        return records_df.observe(
            input_name, F.count("*").alias("n_records"), max_timestamp
        )

    def _each_batch(
        self,
        query_name: str,
        stream_df: DataFrame,
        handler: Callable[[Batch], None],
        lookup: StateLookup | None = None,
        *,
        output_mode: str = "append",
        **trigger_options,
    ) -> StreamingQuery:
        """Start a query that applies `handler` to each batch with exactly-once semantics.

        Tables are committed last, with the batch id as the version. A batch retried before that
        commit sees the same rows and tables, so it produces the same outputs, and folder sinks
        skip any that are already written. A batch retried after the commit skips the handler.
        """
        root = self.store(query_name).root
        sink = self.output
        lease = self._lease
        changelog = self.changelog(query_name)
        if lookup:
            stream_df = lookup.attach(
                stream_df, self.changelog(lookup.kept_by or query_name)
            )
            output_mode = "update"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            lease.check()
            store = Store(batch_df.sparkSession, root)
            state = None
            if store.version == batch_id:
                _advance_state(batch_df)
                return
            with ExitStack() as stack:
                if lookup:
                    stack.callback(batch_df.persist().unpersist)
                    if (
                        input_and_state := lookup.detach(batch_df, changelog, batch_id)
                    ) is None:
                        return
                    batch_df, state = input_and_state
                with store.commit(batch_id) as commit:
                    handler(Batch(batch_df, commit, state, sink, changelog, stack))

        tracked_handler = TrackedBatchHandler(process_batch)
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            tracked_handler
        )
        return tracked_handler.guard(self._start(query_name, writer, **trigger_options))

    def _start(
        self,
        query_name: str,
        writer: DataStreamWriter,
        *,
        until_caught_up: bool = False,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query under this application's id, with its own checkpoint."""
        settings = self.settings
        if until_caught_up or settings.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval or settings.interval)
        with _query_settings(self.spark, settings.partitions):
            query = writer.start(
                queryName=f"{settings.app_id}/{query_name}",
                checkpointLocation=self.checkpoint(query_name),
            )
        self.started.append((query_name, query))
        return query

    @contextmanager
    def _starting(self) -> Iterator[None]:
        self._is_starting = True
        try:
            yield
        finally:
            self._is_starting = False

    def _is_alive(self) -> bool:
        return self._is_starting or any(
            query.isActive for query in self.queries.values()
        )

    @contextmanager
    def _owned_id(self, stand_by: bool = False) -> Iterator[Lease]:
        """Hold the id's lease for the block. The id must not be in use or belong to another job."""
        app_id = self.settings.app_id
        lease_seconds = self.settings.lease_seconds
        lease = Lease(
            self.spark, f"{self._home()}/_owners", lease_seconds, self._is_alive
        )
        while not lease.acquire():
            if not stand_by:
                raise AlreadyRunningError(f"the application {app_id} is running")
            time.sleep(_STANDBY_POLL_SECONDS)
        try:
            marker = self._generation_marker()
            if marker is None:
                self._begin_generation(1)
            elif (owner_job := marker.partition("-")[2]) != self.job:
                raise ValueError(
                    f"the application id {app_id} belongs to the job {owner_job}"
                )
            yield lease
        finally:
            lease.release()

    def _begin_generation(self, generation: int) -> None:
        if self._output_of(generation).is_in_use(self.spark):
            raise ValueError(
                f"{self.settings.app_id} has output that its state does not know of"
            )
        create_marker(
            self.spark, f"{self._home()}/_generations/{generation:06d}-{self.job}"
        )

    def _generation_marker(self) -> str | None:
        return get_max_name(self.spark, f"{self._home()}/_generations")

    def _generation_no(self) -> int:
        marker = self._generation_marker()
        return int(marker.partition("-")[0]) if marker else 1

    def _stop_requests(self) -> int:
        return int(get_max_name(self.spark, f"{self._home()}/_stop_requests") or 0)

    def _output_of(self, generation: int) -> Sink:
        return self.settings.output.of_application(
            self.settings.app_id, f"generation-{generation}"
        )

    def _query_folder(self, query_name: str) -> str:
        return f"{self._home()}/generation-{self._generation_no()}/{query_name}"

    def _progress_folder(self) -> str:
        folder = self._query_folder("_progress")
        make_folder(self.spark, folder)
        return folder

    def _home(self) -> str:
        return f"{self.settings.state}/{self.settings.app_id}"


@contextmanager
def running(*applications: Application, stand_by: bool = False) -> Iterator[None]:
    """Run applications concurrently within the block and stop them all on exit, even on error."""
    app_ids = [application.settings.app_id for application in applications]
    duplicate_ids = sorted({app_id for app_id in app_ids if app_ids.count(app_id) > 1})
    if duplicate_ids:
        raise ValueError(
            f"more than one job has the application id {', '.join(duplicate_ids)}"
        )
    started = []
    try:
        for application in applications:
            application.start(stand_by)
            started.append(application)
        yield
    finally:
        _stop_applications(started)


def run_applications(*applications: Application) -> None:
    """Start applications, process all available input, and stop them."""
    with running(*applications):
        for application in applications:
            application.drain()


def serve(
    applications: Sequence[Application],
    shutdown: Event,
    on_poll: Callable[[], None] = lambda: None,
    poll_seconds: float = 1,
) -> None:
    """Run applications until `shutdown` is set, or each has finished or received a stop request.

    If a query fails, all applications are stopped and its error is raised.
    """
    with running(*applications):
        active = list(applications)
        while active and not shutdown.wait(poll_seconds):
            for query in _get_queries(active):
                if error := query.exception():
                    raise error
            finished = [application for application in active if _is_done(application)]
            _stop_applications(finished)
            active = [
                application for application in active if application not in finished
            ]
            on_poll()


def _get_queries(applications: Sequence[Application]) -> list[StreamingQuery]:
    return [
        query for application in applications for query in application.queries.values()
    ]


def _is_done(application: Application) -> bool:
    completed = (
        not query.isActive and not query.exception()
        for query in _get_queries([application])
    )
    return all(completed) or application.is_stop_requested


def _stop_applications(applications: Sequence[Application]) -> None:
    with ExitStack() as stack:
        for application in applications:
            stack.push(application._while_running)
        stop_between_batches(
            {
                query: application.settings.stop_seconds
                for application in applications
                for query in application.queries.values()
            }
        )


@contextmanager
def _query_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily override the session config, which a query copies when it starts."""
    with _START_LOCK, ExitStack() as stack:
        for key, value in _STATE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        if partitions:
            stack.callback(
                spark.conf.set,
                _SHUFFLE_PARTITIONS_KEY,
                spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
            )
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions)
        yield


def _advance_state(batch_df: DataFrame) -> None:
    """Consume a skipped batch, since Spark commits upstream state only if the batch is read."""
    batch_df.write.format("noop").mode("append").save()
