"""Replay archived logs through streaming applications.

An archive has no arrival order. Order-independent jobs read the files in place. For all other
jobs, or if there are too few files for multiple batches, the log is rewritten once as *slices* of
consecutive offset ranges, which are moved one at a time into a streaming source directory.
Records then arrive in log order, in micro-batches that are each processed in parallel.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple, TypeVar

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.sizing import MEBIBYTE, batch_bytes, estimate_input_bytes
from logtally.sources import files
from logtally.sources.connectors import FolderSink, FolderSource
from logtally.sources.records import RECORD_SCHEMA, read_archive
from logtally.streaming.application import Application, Settings, running

MIN_SLICES = 3

# An archive sorted by offset yields few files per slice. Small row groups keep them splittable.
_ROW_GROUP_BYTES = 4 * MEBIBYTE

App = TypeVar("App", bound=Application)


class InPlaceSource(NamedTuple):
    """Files streamed in place. `opening` is the subset read before the restart."""

    source: FolderSource
    opening: FolderSource
    size: int


# DataFrame inputs are partitioned into slices.
Input = DataFrame | InPlaceSource


class Replay:
    """Manages the streaming inputs of applications that replay an archive."""

    def __init__(
        self,
        spark: SparkSession,
        scratch_dir: str,
        inputs: Mapping[str, Input],
        by: Column | None,
    ):
        self._spark = spark
        self._scratch = scratch_dir
        self._size = max(
            log.size if isinstance(log, InPlaceSource) else estimate_input_bytes(log)
            for log in inputs.values()
        )
        self.slices = range(
            1, max(MIN_SLICES, math.ceil(self._size / batch_bytes(spark))) + 1
        )
        self._sources, self._openings = {}, {}
        for name, log in inputs.items():
            if isinstance(log, InPlaceSource):
                self._sources[name], self._openings[name] = log.source, log.opening
            else:
                self._sources[name] = self._openings[name] = self._cut(name, log, by)

    def settings(self, job: str, **inputs: FolderSource) -> Settings:
        """Build settings with a new ID and work directory; `inputs` defaults to this replay's."""
        # One partition per MiB of a batch up to the core count, then one per 64 MiB.
        n_cores = self._spark.sparkContext.defaultParallelism
        batch_mib = min(self._size, batch_bytes(self._spark)) // MEBIBYTE + 1
        work_dir = files.new_work_folder(self._spark, "application")
        return Settings(
            f"{job}-{uuid.uuid4().hex[:8]}",
            inputs or self._sources,
            FolderSink(f"{work_dir}/output"),
            f"{work_dir}/state",
            partitions=max(min(batch_mib, n_cores), batch_mib // 64),
        )

    def deliver(self, slice_id: int, *names: str) -> None:
        """Move one slice of each named log (all logs by default) into its source directory."""
        for name in names or self._sources:
            staging_path = f"{self._scratch}/{name}/waiting/slice={slice_id}"
            if files.exists(self._spark, staging_path):
                files.move(
                    self._spark,
                    staging_path,
                    f"{self._scratch}/{name}/arrived/{slice_id}",
                )

    def deliver_all(self) -> dict[str, FolderSource]:
        """Deliver all slices and return sources limited to about one slice's bytes per batch."""
        for slice_id in self.slices:
            self.deliver(slice_id)

        def with_rate_limit(source: FolderSource) -> FolderSource:
            max_bytes = (
                files.get_folder_size(self._spark, source.path) // len(self.slices) + 1
            )
            return replace(source, options=_batch_size_options(max_bytes))

        return {
            name: src if src.options else with_rate_limit(src)
            for name, src in self._sources.items()
        }

    def step_through(
        self, slice_ids: Iterable[int], *applications: Application
    ) -> None:
        """Deliver slices one at a time, waiting for the running applications to process each."""
        for slice_id in slice_ids:
            self.deliver(slice_id)
            for application in applications:
                application.drain()

    def play(self, *applications: Application) -> None:
        """Run applications over the first slice or file, stop them, and restart for the rest."""
        initial_apps = [
            application.with_inputs(self._openings) for application in applications
        ]
        with running(*initial_apps):
            self.step_through(self.slices[:1], *initial_apps)
        with running(*applications):
            self.step_through(self.slices[1:], *applications)

    def _cut(self, name: str, log_df: DataFrame, by: Column | None) -> FolderSource:
        if by is None:
            # Rows within a slice are unordered, so each slice must be read as a single batch.
            sliced_df = _slice_by_offset(log_df, len(self.slices))
            options = {}
        else:
            sliced_df = log_df.withColumn("slice", by)
            options = _batch_size_options(batch_bytes(self._spark))
        writer = sliced_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("slice").parquet(f"{self._scratch}/{name}/waiting")
        files.make_folder(self._spark, f"{self._scratch}/{name}/arrived")
        return FolderSource(f"{self._scratch}/{name}/arrived", options=options)


@contextmanager
def replay(
    spark: SparkSession, by: Column | None = None, **inputs: Input
) -> Iterator[Replay]:
    """Yield a replay whose slices are cleaned up when the context exits.

    If given, `by` assigns slice IDs instead of the offsets. Such a slice may span multiple batches.
    """
    with files.scratch_folder(spark, "replay") as scratch_dir:
        yield Replay(spark, scratch_dir, inputs, by)


def run_replayed(job: type[App], spark: SparkSession, **inputs: Input) -> App:
    """Run a job over a replay with one restart, and return the application to read results from."""
    with replay(spark, **inputs) as log_replay:
        application = job(spark, log_replay.settings(job.job))
        log_replay.play(application)
    return application


def run_in_place(job: type[App], spark: SparkSession, folder: str, **logs: str) -> App:
    """Run an order-independent job over the named logs of an archive, without a restart."""
    sources = {
        name: all_at_start(spark, folder, log_name) for name, log_name in logs.items()
    }
    with replay(spark, **sources) as log_replay:
        application = job(
            spark, replace(log_replay.settings(job.job), until_caught_up=True)
        )
        application.run()
    return application


def run_side_by_side(
    job: Callable[..., App], spark: SparkSession, **inputs: Input
) -> App:
    """Run a job with all inputs available up front, each with its own rate limit."""
    with replay(spark, **inputs) as log_replay:
        application = job(
            spark, log_replay.settings("live", **log_replay.deliver_all())
        )
        application.run()
    return application


def in_any_order(
    spark: SparkSession, folder: str, name: str, schema: str = RECORD_SCHEMA
) -> Input:
    """Return an archived log as input for an order-independent job.

    The log is read in place if its files form multiple batches of bounded size, otherwise sliced.
    """
    log_df = read_archive(spark, folder, name, schema)
    files_df = spark.read.load(f"{folder}/{name}.parquet", "binaryFile")
    total_bytes, max_file_bytes = (
        n or 0 for n in files_df.agg(F.sum("length"), F.max("length")).first()
    )
    has_small_files = (
        2 * max_file_bytes < total_bytes and max_file_bytes <= batch_bytes(spark)
    )
    first_row = (
        log_df.select("_metadata.file_name").first() if has_small_files else None
    )
    if first_row is None:
        return log_df
    source = _create_folder_source(
        spark, folder, name, min(total_bytes // MIN_SLICES, batch_bytes(spark))
    )
    first_file_options = {
        **source.options,
        "pathGlobFilter": re.escape(first_row.file_name),
    }
    return InPlaceSource(
        source, replace(source, options=first_file_options), total_bytes
    )


def create_live_input(spark: SparkSession, source: FolderSource) -> InPlaceSource:
    """Create an input for a topic that producers append to while it is being read."""
    source = replace(source, options=_batch_size_options(batch_bytes(spark)))
    return InPlaceSource(source, source, estimate_input_bytes(source.read(spark)))


def all_at_start(spark: SparkSession, folder: str, name: str) -> InPlaceSource:
    """Return an archived log that is fully available on the first run, e.g. for a lookup table."""
    source = _create_folder_source(spark, folder, name, batch_bytes(spark))
    return InPlaceSource(
        source, source, estimate_input_bytes(read_archive(spark, folder, name))
    )


def _create_folder_source(
    spark: SparkSession, folder: str, name: str, max_bytes: int
) -> FolderSource:
    path = f"{folder}/{name}.parquet"
    if files.is_file(spark, path):
        # The file stream source only accepts a single file as a glob pattern.
        path = f"{folder}/{{{name}.parquet}}"
    # Treat subdirectories as partitions, consistent with `read_archive`.
    return FolderSource(
        path, options=_batch_size_options(max_bytes) | {"recursiveFileLookup": "false"}
    )


def _batch_size_options(max_bytes: int) -> dict[str, str]:
    return {"maxBytesPerTrigger": str(max_bytes)}


def _slice_by_offset(log_df: DataFrame, n_slices: int) -> DataFrame:
    """Add a 1-based ``slice`` column that buckets offsets into ranges of similar row count."""
    probabilities = [i / n_slices for i in range(1, n_slices)]
    upper_bounds = log_df.approxQuantile(
        "log_offset", probabilities, 0.05 / n_slices
    ) or [0]
    splits = [
        -math.inf,
        *sorted({math.nextafter(bound, math.inf) for bound in upper_bounds}),
        math.inf,
    ]
    sliced_df = Bucketizer(
        splits=splits, inputCol="log_offset", outputCol="slice"
    ).transform(log_df)
    sliced_df = sliced_df.withColumn("slice", F.col("slice").cast("int") + 1)
    # With many slices and no shuffle, every task could write one small file per slice.
    return sliced_df.hint("rebalance", "slice") if n_slices > MIN_SLICES else sliced_df
