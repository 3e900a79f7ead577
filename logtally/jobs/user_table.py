"""Maintain the stored user table and the user count per city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain import profiles
from logtally.functions.text import extract_field
from logtally.functions.wire import decode_long, encode_long
from logtally.operators.keyed import (
    combine_by_sum,
    compute_count_deltas,
    keep_newest,
    latest_by_key,
    drop_noop_changes,
)
from logtally.operators.lookup import point_lookup
from logtally.sources.connectors import OutputLog
from logtally.sources.records import LOG_ORDER, POSITION_SCHEMA
from logtally.sources.store import Commit, Store, Table
from logtally.streaming.application import Application, Batch
from logtally.streaming.keyed_state import StateLookup

# A deleted user is kept as a tombstone (null profile), whose log position stops older late or
# redelivered records from restoring the user. The table is merge-on-read: updates are appended
# without reading it, and readers take the latest row in log order.
USERS = Table(
    "users",
    f"user_name string, profile string, {POSITION_SCHEMA}, msg_ts timestamp",
    keys=("user_name",),
    order=LOG_ORDER,
)
RESIDENTS = Table(
    "residents",
    f"user_name string, city string, {POSITION_SCHEMA}",
    keys=("user_name",),
)
CITY_COUNTS = Table("city_counts", "city string, n_users bigint", keys=("city",))

CITY_LOG = OutputLog("city_counts", "msg_key string, msg_value binary")


class UserTableKeeper(Application):
    """Keeps `USERS` up to date. The result is independent of record arrival order."""

    job = "user_table"
    input_names = ("profiles",)

    def _start_queries(self) -> None:
        self._each_batch("users", self._records("profiles"), upsert_batch)

    def users(self) -> DataFrame:
        """Return each current user's ``profile`` and ``updated_at`` timestamp."""
        current_users = read_current_users(self.store("users"))
        return current_users.select(
            "user_name", "profile", F.col("msg_ts").alias("updated_at")
        )

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """Look up stored profiles by user name."""
        return lookup_users(self.store("users"), keys)


class CityCounter(Application):
    """Publishes each city's user count whenever profile updates or deletes change it."""

    job = "city_counter"
    input_names = ("profiles",)
    output_logs = (CITY_LOG,)

    def _start_queries(self) -> None:
        updates = profiles.extract_profile_updates(self._records("profiles"))
        city_updates = updates.withColumn(
            "city", extract_field(F.col("profile"), "city")
        ).drop("profile")
        self._each_batch(
            "counts", city_updates, self._count, StateLookup(RESIDENTS, city_updates)
        )

    def _count(self, batch: Batch) -> None:
        city_updates = batch.rows
        resident_changes = batch.merge(
            latest_by_key(city_updates, ["user_name"]), keep_newest
        )
        deltas = compute_count_deltas(
            resident_changes, "city", "n_users", named=city_updates
        )
        counts = drop_noop_changes(
            batch.commit.merge(CITY_COUNTS, deltas, combine_by_sum("n_users"))
        )
        value = encode_long(F.col("n_users")).alias("msg_value")
        batch.publish(CITY_LOG, counts.select(F.col("city").alias("msg_key"), value))

    def counts(self) -> DataFrame:
        """Return the latest published ``n_users`` for each ``city``."""
        return self.output.read_last(self.spark, CITY_LOG).select(
            F.col("msg_key").alias("city"),
            decode_long(F.col("msg_value")).alias("n_users"),
        )


def upsert_users(commit: Commit, log: DataFrame) -> DataFrame:
    """Merge new inserts, updates and deletes into `USERS`. Usable as a `catch_up` step."""
    return commit.append(USERS, profiles.get_latest_updates(log, "msg_ts"))


def rebuild_users(store: Store, log: DataFrame) -> None:
    """Rebuild `USERS` from a full log, sorted by user so that a lookup reads one row group."""
    with store.commit() as commit:
        commit.replace(
            USERS, profiles.get_latest_updates(log, "msg_ts").orderBy("user_name")
        )


def upsert_batch(batch: Batch) -> DataFrame:
    """Upsert a micro-batch of profiles into `USERS`; return each affected user's latest update."""
    return upsert_users(batch.commit, batch.rows)


def read_current_users(store: Store) -> DataFrame:
    """Return the stored users, excluding tombstones."""
    return profiles.drop_tombstones(store.read(USERS))


def lookup_users(store: Store, keys: Sequence[str] | DataFrame) -> DataFrame:
    """Look up ``profile`` for a list or DataFrame of keys; null for deleted or unknown users."""
    return point_lookup(
        store.read(USERS).select("user_name", "profile"), "user_name", keys
    )
