"""Keyed tables in Spark's state store, so a batch's cost depends only on the keys it touches.

Every change to a state table is appended to a *changelog*. A query that needs the table streams
the changelog into a built-in aggregation that keeps the latest row per key. The keys of the
query's input go through the same aggregation with null values. In update mode, Spark then emits
exactly the stored rows for each batch's keys, alongside the input itself. Hot keys are partially
aggregated before the shuffle, as in any aggregation, and no row leaves the JVM.

An aggregation alone does not expose a key's previous value, which retractions and running
aggregates need. With this approach, each batch sees the state from before its own updates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.sources.batch_folder import BatchFolder
from logtally.sources.store import VERSION_COLUMN, Table


@dataclass(frozen=True)
class StateLookup:
    """A lookup of keys in a state table. `asked` is a stream with the table's key columns.

    The query owns the table, unless `kept_by` names another query in the application.
    """

    table: Table
    asked: DataFrame
    kept_by: str | None = None

    def attach(self, input_df: DataFrame, changelog: BatchFolder) -> DataFrame:
        """Union the input (``row``) with the state rows (``stored``) and their `VERSION_COLUMN`."""
        table = self.table
        key = F.struct(*self.table.keys).alias("key")
        changes_df = changelog.stream(table.schema).select(
            key,
            F.struct(*table.columns).alias("stored"),
            F.struct(*table.order).alias("rank"),
            VERSION_COLUMN,
        )
        # Every batch updates the rollup's grand total row, so the table version is always emitted.
        state_df = (
            changes_df.unionByName(self.asked.select(key), allowMissingColumns=True)
            .rollup("key")
            .agg(
                F.max_by("stored", "rank").alias("stored"),
                F.max(VERSION_COLUMN).alias(VERSION_COLUMN),
            )
            .select(
                F.when(F.col("key").isNotNull(), F.col("stored")).alias("stored"),
                VERSION_COLUMN,
            )
        )
        return input_df.select(F.struct("*").alias("row")).unionByName(
            state_df, allowMissingColumns=True
        )

    def detach(
        self, batch_df: DataFrame, changelog: BatchFolder, batch_id: int
    ) -> tuple[DataFrame, "Known"] | None:
        """Split a cached batch from `attach` into input and state; return None if it has no input."""
        n_rows, version = batch_df.agg(
            F.count("row"), F.coalesce(F.max(VERSION_COLUMN), F.lit(-1))
        ).first()
        if not n_rows:
            return None
        state_df = batch_df.dropna(subset="stored").select("stored.*")
        # An availableNow run lists its sources only once, so its own changes are not streamed back.
        if self.kept_by is None and (
            pending_folders := changelog.folders_between(version, batch_id)
        ):
            state_df = self._with_changes(state_df, version, pending_folders)
        return batch_df.dropna(subset="row").select("row.*"), Known(
            self.table, state_df, version
        )

    def _with_changes(
        self, state_df: DataFrame, version: int, folders: list[str]
    ) -> DataFrame:
        state_df = state_df.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint"))
        changes_df = state_df.sparkSession.read.schema(state_df.schema).parquet(
            *folders
        )
        return self.table.newest(state_df.unionByName(changes_df)).drop(VERSION_COLUMN)


@dataclass(frozen=True)
class Known:
    """State `rows` for at least the requested keys, as of the owning query's batch `version`."""

    table: Table
    rows: DataFrame
    version: int
