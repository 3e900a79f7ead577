"""Parquet tables with atomic multi-table commits.

A commit writes new folders and then creates one empty marker file::

    <root>/<table>/<page>/<version>-<attempt>.whole     replaces all earlier data
    <root>/<table>/<page>/<version>-<attempt>.added     appends rows (upserts in a keyed table)
    <root>/_commits/<page>/<version>-<attempt>

Readers see only folders that have a commit marker, so a failed attempt is never visible. Nothing
is renamed, overwritten or deleted, which also makes this safe on object stores and for slow
readers. Versions are grouped into pages of 100, so micro-batches list only the latest pages,
no matter how long the stream has run. A store supports one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.operators.keyed import PREVIOUS, Combine, latest_by_key
from logtally.operators.lookup import prefilter_by_keys
from logtally.sources.files import (
    create_marker,
    get_folder_size,
    list_names_descending,
    new_work_folder,
)
from logtally.sources.records import create_small_df

VERSION_COLUMN = "commit_no"

# At this commit interval, a keyed table is compacted into one folder if its deltas are at least
# as large as its base. This keeps the cost of compaction bounded by the cost of the appends.
COMMITS_PER_COMPACTION = 16

_WHOLE, _ADDED = "whole", "added"
_COMMITS_DIR = "_commits"
_RESULT_DIR = "rows"
_VERSIONS_PER_PAGE = 100


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. Rows are deduplicated on `keys`, keeping the last by `order`."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = (VERSION_COLUMN,)

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        return latest_by_key(df, self.keys, self.order)

    def changes(
        self, stored_df: DataFrame, updates_df: DataFrame, combine: Combine
    ) -> DataFrame:
        """Return the merged row for each updated key, with its old values in `PREVIOUS`."""
        keys, previous = list(self.keys), F.col(PREVIOUS)
        values = F.struct(*(name for name in self.columns if name not in keys))
        merged = F.when(previous.isNull(), values).otherwise(combine(previous, values))
        joined_df = updates_df.join(
            stored_df.select(*keys, values.alias(PREVIOUS)), keys, "left"
        )
        return joined_df.withColumn("_merged", merged).select(
            *keys, "_merged.*", PREVIOUS
        )


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: int | None = None):
        self.spark = spark
        self.root = root
        self._as_of = as_of

    def snapshot(self, version: int | None = None) -> "Store":
        """Return a read-only view pinned to `version`, which defaults to the current version."""
        return Store(
            self.spark, self.root, self.version if version is None else version
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        if self._as_of is not None:
            return self._as_of
        return next(map(_parse_version, self._entries(_COMMITS_DIR)), -1)

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator["Commit"]:
        """Open a transaction that commits atomically when the block exits without an error."""
        if self._as_of is not None:
            raise ValueError("a snapshot cannot be changed")
        base_version = self.version
        version = base_version + 1 if version is None else version
        if version <= base_version:
            raise ValueError(
                f"{self.root} is at version {base_version} and cannot commit {version}"
            )
        commit = Commit(self.snapshot(base_version), version)
        yield commit
        if self.version != base_version:
            raise RuntimeError(f"another writer has committed to {self.root}")
        create_marker(self.spark, f"{self.root}/{_COMMITS_DIR}/{commit.name}")

    def read(self, table: Table, needed: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows. Later commits do not affect the returned DataFrame.

        If `needed` is given, rows whose keys are not in it may be filtered out.
        """
        return self._current(table, self.folders(table.name), needed)

    def history(self, table: Table) -> DataFrame:
        """Return all rows written since the table was last replaced, including `VERSION_COLUMN`."""
        return self._scan(table, self.folders(table.name))

    def folders(self, name: str) -> list[str]:
        """List a table's active data folders, newest first."""
        version, active_folders = self.version, []
        for page in list_names_descending(self.spark, f"{self.root}/{name}"):
            committed = set(
                list_names_descending(self.spark, f"{self.root}/{_COMMITS_DIR}/{page}")
            )
            for folder in list_names_descending(
                self.spark, f"{self.root}/{name}/{page}"
            ):
                commit_name, _, kind = folder.partition(".")
                if commit_name in committed and _parse_version(commit_name) <= version:
                    active_folders.append(f"{self.root}/{name}/{page}/{folder}")
                    if kind == _WHOLE:
                        return active_folders
        return active_folders

    def superseded(self) -> list[str]:
        """List folders that new readers no longer use, as candidates for retention cleanup."""
        snapshot, unused_folders = self.snapshot(), set()
        for name in set(list_names_descending(self.spark, self.root)) - {_COMMITS_DIR}:
            candidates = {
                path
                for path in self._entries(name)
                if _parse_version(path) <= snapshot.version
            }
            unused_folders |= candidates - set(snapshot.folders(name))
        return sorted(unused_folders)

    def _entries(self, name: str) -> Iterator[str]:
        for page in list_names_descending(self.spark, f"{self.root}/{name}"):
            for entry in list_names_descending(
                self.spark, f"{self.root}/{name}/{page}"
            ):
                yield f"{self.root}/{name}/{page}/{entry}"

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = f"{table.schema}, {VERSION_COLUMN} bigint"
        if not folders:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _current(
        self, table: Table, folders: list[str], needed: DataFrame | None
    ) -> DataFrame:
        df = self._scan(table, folders)
        if needed is not None:
            df = prefilter_by_keys(df, needed, table.keys)
        if table.keys and len(folders) > 1:
            df = table.newest(df)
        return df.drop(VERSION_COLUMN)


class Commit:
    """The writes of a single commit. Each write returns its rows, read back from storage.

    `store` is the snapshot from before the commit. Each table can be written once per commit.
    """

    def __init__(self, store: Store, version: int):
        self.store = store
        self.version = version
        self.name = f"{version // _VERSIONS_PER_PAGE:010d}/{version:012d}-{uuid.uuid4().hex[:12]}"

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`."""
        return self._write(table, df.select(*table.columns), _WHOLE)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table. For a keyed table, `df` must have at most one row per key."""
        return self._add(table, df.select(*table.columns))

    def merge(self, table: Table, updates_df: DataFrame, combine: Combine) -> DataFrame:
        """Upsert one row per key, merging existing keys with `combine` and inserting new ones as is.

        Only the affected keys are written. Returns their new rows, with the old values
        in the `PREVIOUS` column.
        """
        stored_df = self.store.read(table, needed=updates_df)
        return self._add(table, table.changes(stored_df, updates_df, combine))

    def _add(self, table: Table, df: DataFrame) -> DataFrame:
        written_df = self._write(table, df, _ADDED)
        versions = (max(self.store.version, 0), self.version)
        if (
            table.keys
            and len({version // COMMITS_PER_COMPACTION for version in versions}) > 1
        ):
            folders = [self._folder(table, _ADDED), *self.store.folders(table.name)]
            *delta_sizes, base_size = (
                get_folder_size(self.store.spark, folder) for folder in folders
            )
            if sum(delta_sizes) >= base_size:
                current_df = self.store._current(table, folders, needed=None)
                self.replace(table, current_df.sortWithinPartitions(*table.keys))
        return written_df

    def _write(self, table: Table, df: DataFrame, kind: str) -> DataFrame:
        folder = self._folder(table, kind)
        df.withColumn(VERSION_COLUMN, F.lit(self.version).cast("bigint")).write.parquet(
            folder
        )
        return self.store.spark.read.schema(df.schema).parquet(folder)

    def _folder(self, table: Table, kind: str) -> str:
        return f"{self.store.root}/{table.name}/{self.name}.{kind}"


def save_table(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a result table, atomically replacing any earlier one, and read it back.

    If `folder` is omitted, the table is written to a new work folder.
    """
    spark = df.sparkSession
    with Store(spark, folder or new_work_folder(spark, "table")).commit() as commit:
        return commit.replace(Table(_RESULT_DIR, df.schema.toDDL()), df)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table most recently written by `save_table`."""
    folders = Store(spark, folder).folders(_RESULT_DIR)
    if not folders:
        raise FileNotFoundError(f"no table has been saved in {folder}")
    return spark.read.parquet(*folders).drop(VERSION_COLUMN)


def _parse_version(path: str) -> int:
    return int(path.rpartition("/")[2].partition("-")[0])
