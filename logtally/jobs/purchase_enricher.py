"""Enrich a purchase stream from the user table and backfill late-arriving profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import enrichment
from logtally.domain.enrichment import enriched_text, has_profile
from logtally.jobs.user_table import USERS, lookup_users, upsert_batch
from logtally.operators.sizing import materialize
from logtally.sources.connectors import OutputLog
from logtally.sources.files import scratch_folder
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS, POSITION_SCHEMA
from logtally.sources.store import Store, Table
from logtally.streaming.application import Application, Batch, Settings
from logtally.streaming.keyed_state import StateLookup
from logtally.streaming.redeliveries import deduplicate_records

_OUTPUT_SCHEMA = f"msg_key string, msg_value string, {POSITION_SCHEMA}, msg_ts timestamp, table_version bigint"

INNER_LOG = OutputLog("inner", _OUTPUT_SCHEMA, order=LOG_ORDER)
LEFT_LOG = OutputLog("left", _OUTPUT_SCHEMA, order=LOG_ORDER)

# Purchases without a profile are also written to `INCOMPLETE`, so a backfill only scans those. The
# backfill removes repaired purchases from that table and appends their new rows to `ENRICHED`.
_PURCHASE_SCHEMA = f"{POSITION_SCHEMA}, user_name string, purchase string"
ENRICHED = Table("enriched", f"{_PURCHASE_SCHEMA}, profile string, fill_state string")
INCOMPLETE = Table("incomplete", _PURCHASE_SCHEMA)


class UserTableReader(Application):
    """Base application that looks up users in a table built from its ``profiles`` input.

    With `load_first`, the table catches up on every start, before any lookups. With
    `follow_profiles`, a separate query keeps it current, triggered every `profile_interval` if
    set; neither query waits for the other. Otherwise, the table is static until the next start.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        follow_profiles: bool = True,
        load_first: bool = True,
        profile_interval: str | None = None,
    ):
        super().__init__(spark, settings)
        self.follow_profiles = follow_profiles
        self.load_first = load_first
        self.profile_interval = profile_interval

    def _start_user_table(self, lookup_keys: DataFrame) -> StateLookup:
        """Start maintaining the user table and return a lookup on the stream's ``user_name``."""

        def update_users(batch: Batch) -> None:
            batch.remember(upsert_batch(batch))

        updates = self._records("profiles")
        should_follow = self.follow_profiles and not self.settings.until_caught_up
        if self.load_first or not should_follow:
            self._each_batch(
                "users", updates, update_users, until_caught_up=True
            ).awaitTermination()
        if should_follow:
            self._each_batch(
                "users", updates, update_users, interval=self.profile_interval
            )
        return StateLookup(USERS, lookup_keys, kept_by="users")

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """Look up profiles by user name in this application's user table."""
        return lookup_users(self.store("users"), keys)


class PurchaseEnricher(UserTableReader):
    """Publishes each purchase with its buyer's profile as of processing time.

    The ``left`` output receives every purchase and ``inner`` only those with a profile. User table
    updates emit no output. Each record includes the ``table_version`` it was joined against.
    """

    job = "purchase_enricher"
    input_names = ("purchases", "profiles")
    output_logs = (INNER_LOG, LEFT_LOG)

    def _start_queries(self) -> None:
        stream = enrichment.to_purchases(self._records("purchases"), "topic", "msg_ts")
        purchases = deduplicate_records(
            stream, *POSITION_COLUMNS, "msg_ts", "user_name", "purchase"
        )
        self._each_batch(
            "purchases", purchases, self._enrich, self._start_user_table(stream)
        )

    def _enrich(self, batch: Batch) -> None:
        joined = batch.keep(enrichment.with_profile(batch.rows, batch.known.rows))
        records = joined.withColumns(
            {
                "msg_key": F.col("user_name"),
                "msg_value": enriched_text(),
                "table_version": F.lit(batch.known.version).cast("bigint"),
            }
        )
        batch.publish(LEFT_LOG, records)
        batch.publish(INNER_LOG, records.filter(has_profile()))

    def enriched(self, log: OutputLog, *columns: str | Column) -> DataFrame:
        """Return the enriched purchases published to `log`."""
        return self.output.read(self.spark, log).select(
            *POSITION_COLUMNS,
            F.col("msg_key").alias("user_name"),
            *columns,
            F.col("msg_value").alias("enriched"),
        )

    def both_outputs(self) -> DataFrame:
        """Return the union of both outputs, with each row tagged by ``output_name``."""
        inner, left = (
            self.enriched(log).select(F.lit(log.name).alias("output_name"), "*")
            for log in (INNER_LOG, LEFT_LOG)
        )
        return inner.unionByName(left)


def write_enriched(store: Store, purchases: DataFrame) -> None:
    """Append purchases to `ENRICHED`, and those with a null ``profile`` also to `INCOMPLETE`."""
    with store.commit() as commit:
        written = commit.append(ENRICHED, _with_fill_state(purchases, "matched"))
        commit.append(INCOMPLETE, written.filter(~has_profile()))


def backfill(store: Store, users: DataFrame) -> bool:
    """Backfill stored purchases that lack a profile with their buyer's current profile.

    Returns False without committing if no purchase can be backfilled.
    """
    with scratch_folder(store.spark, "backfill") as scratch_dir:
        joined = enrichment.with_profile(store.read(INCOMPLETE), users)
        joined = materialize(joined, f"{scratch_dir}/retried")
        if joined.filter(has_profile()).isEmpty():
            return False
        with store.commit() as commit:
            commit.append(
                ENRICHED, _with_fill_state(joined.filter(has_profile()), "backfilled")
            )
            commit.replace(INCOMPLETE, joined.filter(~has_profile()))
    return True


def read_enriched(store: Store) -> DataFrame:
    """Read all purchases with their ``fill_state``: ``matched``, ``backfilled`` or ``missing``."""
    store = store.snapshot()
    unmatched = store.read(INCOMPLETE).withColumn("fill_state", F.lit("missing"))
    purchases = (
        store.read(ENRICHED)
        .filter(has_profile())
        .unionByName(unmatched, allowMissingColumns=True)
    )
    return purchases.select(
        *POSITION_COLUMNS, "user_name", enriched_text(), "fill_state"
    )


def _with_fill_state(purchases: DataFrame, matched_state: str) -> DataFrame:
    return purchases.withColumn(
        "fill_state", F.when(has_profile(), matched_state).otherwise("missing")
    )
