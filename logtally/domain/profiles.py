"""Build a user table from a changelog: records are upserts by key, and nulls are tombstones."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.keyed import latest_by_key
from logtally.operators.scan import max_before, running_sum, scan
from logtally.operators.sizing import materialize_if_expensive
from logtally.sources.records import POSITION_COLUMNS, log_order_struct


def extract_profile_updates(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``user_name``, ``profile`` (null for a tombstone) and position from keyed records."""
    aliased_cols = (
        F.col("msg_key").alias("user_name"),
        F.col("msg_value").alias("profile"),
    )
    return records.filter(F.col("msg_key").isNotNull()).select(
        *aliased_cols, *POSITION_COLUMNS, *columns
    )


def get_latest_updates(log: DataFrame, *columns: str) -> DataFrame:
    """Return the latest update for each user, including tombstones."""
    return latest_by_key(extract_profile_updates(log, *columns), ["user_name"])


def drop_tombstones(users: DataFrame) -> DataFrame:
    """Drop rows with a null profile from the output of `get_latest_updates`."""
    return users.filter(F.col("profile").isNotNull())


def build_user_table(log: DataFrame) -> DataFrame:
    """Return the current ``profile`` and its log position for each non-deleted user."""
    return drop_tombstones(get_latest_updates(log))


def changes(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated updates with ``old_profile``, ``new_profile`` and ``change_type``."""
    deduped = extract_profile_updates(log, *columns).distinct()
    scanned = scan(
        deduped, ["user_name"], before=max_before(log_order_struct("profile"))
    )
    old = F.col("before.profile")
    new = F.col("profile")
    change_type = (
        F.when(old.eqNullSafe(new), "none")
        .when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
    )
    return scanned.select(
        *POSITION_COLUMNS,
        "user_name",
        old.alias("old_profile"),
        new.alias("new_profile"),
        change_type.alias("change_type"),
        *columns,
    )


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per profile version, with its validity interval."""
    effective_changes = materialize_if_expensive(
        changes(log, "msg_ts")
        .filter(F.col("change_type") != "none")
        .drop("old_profile")
    )
    opens_version = F.col("change_type") != "delete"
    closes_version = F.col("change_type") != "insert"
    numbered = scan(
        effective_changes, ["user_name"], begun=running_sum(opens_version.cast("int"))
    )

    # An update belongs to two versions: it opens a new one and closes the previous one.
    n_opened = F.col("begun")
    versions = F.array(
        F.when(opens_version, n_opened),
        F.when(closes_version, n_opened - opens_version.cast("int")),
    )
    boundaries = numbered.select(
        "*", F.posexplode(versions).alias("edge", "version_no")
    )
    is_start = F.col("edge") == 0
    return (
        boundaries.dropna(subset="version_no")
        .groupBy("user_name", "version_no")
        .agg(
            F.max(F.when(is_start, F.col("new_profile"))).alias("profile"),
            F.max(F.when(is_start, F.col("msg_ts"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("msg_ts"))).alias("valid_to"),
            F.max(F.when(~is_start, F.col("change_type"))).alias("ended_by"),
        )
    )


def compact(
    log: DataFrame, tombstone_retention: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compact the log, keeping the latest record for each key unchanged.

    Tombstones are kept only while within `tombstone_retention` of the log's latest timestamp,
    which gives lagging consumers time to see the delete.
    """
    max_ts_micros = log.agg(F.max(F.unix_micros("msg_ts"))).scalar()
    cutoff = max_ts_micros - tombstone_retention // timedelta(microseconds=1)
    latest = latest_by_key(log.filter(F.col("msg_key").isNotNull()), ["msg_key"])
    return latest.filter(
        F.col("msg_value").isNotNull() | (F.unix_micros("msg_ts") >= cutoff)
    )
