"""A folder of Parquet batches that any Spark batch or streaming reader can read directly.

Each batch is staged under a hidden path that readers ignore, then committed by renaming it::

    <root>/_attempts/_<random>/
    <root>/<page>/<number>/                 with an empty marker _batch.<end>.<batch id>.<writer>

Readers never see a failed or partial write, and a writer can check whether it has already
committed a batch. Like Spark's streaming checkpoints, this requires atomic file system renames.
"""

import uuid
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources import files
from logtally.sources.records import create_small_df
from logtally.sources.store import VERSION_COLUMN

OWNER = "owner"

# By default, Spark ignores files more than a week older than the latest file.
STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

_BATCHES_PER_PAGE = 100


class BatchEntry(NamedTuple):
    """A committed batch. `end` is the exclusive end offset of this and all earlier batches."""

    folder: str
    number: int
    end: int
    batch_id: int
    writer: str


class BatchFolder:
    """Batches under one root folder. Each row stores the writer's batch id in `VERSION_COLUMN`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def last(self) -> BatchEntry | None:
        """Return the latest committed batch, or None if there are no batches."""
        return next(self._newest_first(), None)

    def has(self, batch_id: int, writer: str = OWNER) -> bool:
        """Return whether `writer` has committed this batch or a later one. Ids must increase."""
        committed_ids = (
            entry.batch_id for entry in self._newest_first() if entry.writer == writer
        )
        return next(committed_ids, -1) >= batch_id

    def write_attempt(self, df: DataFrame, batch_id: int) -> str:
        """Write a batch to a hidden staging folder and return its path for `commit`."""
        attempt_path = f"{self.root}/_attempts/_{uuid.uuid4().hex}"
        df.withColumn(VERSION_COLUMN, F.lit(batch_id).cast("bigint")).write.parquet(
            attempt_path
        )
        return attempt_path

    def commit(
        self,
        attempt_path: str,
        previous: BatchEntry | None,
        batch_id: int,
        writer: str = OWNER,
        end_offset: int = 0,
    ) -> str:
        """Commit a staged batch after `previous`. Raise if a concurrent writer committed first."""
        sequence_no = previous.number + 1 if previous else 0
        page = f"{self.root}/{sequence_no // _BATCHES_PER_PAGE:010d}"
        folder = f"{page}/{sequence_no:012d}"
        marker = f"_batch.{end_offset}.{batch_id}.{writer}"
        files.create_marker(self.spark, f"{attempt_path}/{marker}")
        files.make_folder(self.spark, page)
        files.move(self.spark, attempt_path, folder)
        # If the target already exists, the rename nests the attempt in it, where it stays hidden.
        if files.exists(self.spark, f"{folder}/{attempt_path.rpartition('/')[2]}"):
            raise RuntimeError(f"another writer has added a batch to {self.root}")
        return folder

    def read(self, schema: str) -> DataFrame:
        """Read all committed batches."""
        schema = f"{schema}, {VERSION_COLUMN} bigint"
        if not files.exists(self.spark, self.root):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            self.root, recursiveFileLookup=True
        )

    def stream(self, schema: str) -> DataFrame:
        """Read existing and newly committed batches as a stream."""
        files.make_folder(self.spark, self.root)
        schema = f"{schema}, {VERSION_COLUMN} bigint"
        return self.spark.readStream.load(
            self.root, "parquet", schema, **STREAM_OPTIONS
        )

    def folders_between(self, after_id: int, before_id: int) -> list[str]:
        """Return the folders of batches strictly between two ids. Assumes a single writer."""
        newer_entries = takewhile(
            lambda entry: entry.batch_id > after_id, self._newest_first()
        )
        return [entry.folder for entry in newer_entries if entry.batch_id < before_id]

    def _newest_first(self) -> Iterator[BatchEntry]:
        for page in filter(
            str.isdigit, files.list_names_descending(self.spark, self.root)
        ):
            for sequence_no in files.list_names_descending(
                self.spark, f"{self.root}/{page}"
            ):
                folder = f"{self.root}/{page}/{sequence_no}"
                marker = files.find_first_match(self.spark, folder, "_batch.*")
                _, end_offset, batch_id, writer = marker.split(".", 3)
                yield BatchEntry(
                    folder, int(sequence_no), int(end_offset), int(batch_id), writer
                )
