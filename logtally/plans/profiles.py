"""Plans over ``user_profiles``."""

from pyspark.sql import DataFrame, SparkSession

from logtally.domain import profiles
from logtally.jobs.catch_up import catch_up, committed_offsets
from logtally.jobs.user_table import (
    CityCounter,
    UserTableKeeper,
    lookup_users,
    rebuild_users,
    upsert_users,
)
from logtally.operators.sizing import removes_its_stages
from logtally.sources.files import new_work_folder
from logtally.sources.records import read_archive, read_commits
from logtally.sources.store import Store, save_table
from logtally.streaming.replay import in_any_order, run_replayed

PROFILES = "user_profiles"
PURCHASES = "user_purchases"
PROFILE_READER = "audit_reader"
LOOKUP_USERS = (
    "quorvane_pay",
    "tavmireth",
    "Oskelune",
    "oskelune",
    "hevlomar_old",
    "guest",
    "",
)


def latest_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log as an upsert table: the latest value per key, treating nulls as tombstones."""
    return profiles.build_user_table(_read_profile_log(spark, sf_dir))


def user_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the user table to a store, then look up users in it."""
    store = Store(spark, new_work_folder(spark, "users"))
    rebuild_users(store, _read_profile_log(spark, sf_dir))
    return lookup_users(store, LOOKUP_USERS)


def user_table_lookup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the user table in two incremental batches, looking up all buyers after each.

    The first batch ends at the committed offsets of `PROFILE_READER`.
    """
    log = _read_profile_log(spark, sf_dir)
    store = Store(spark, new_work_folder(spark, "users"))
    buyers = read_archive(spark, sf_dir, PURCHASES).select("msg_key")
    offsets = committed_offsets(read_commits(spark, sf_dir), PROFILE_READER, PROFILES)
    catch_up(store, log, upsert_users, until=offsets)
    profiles_before = lookup_users(store, buyers).withColumnRenamed(
        "profile", "profile_before"
    )
    catch_up(store, log, upsert_users)
    profiles_after = lookup_users(store, buyers).withColumnRenamed(
        "profile", "profile_after"
    )
    return profiles_before.join(profiles_after, "lookup_key")


def profile_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user table's changelog, with the old and new value of every update."""
    return profiles.changes(_read_profile_log(spark, sf_dir))


@removes_its_stages
def profile_history(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's profile history (SCD Type 2), with a validity interval per version."""
    history = profiles.build_version_history(_read_profile_log(spark, sf_dir))
    return save_table(history, output)


def profile_log_compaction(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted copy of the log: the latest record per key, excluding expired tombstones."""
    return save_table(profiles.compact(_read_profile_log(spark, sf_dir)), output)


def profile_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the profile stream into the stored user table, with a restart; return the table."""
    profile_input = in_any_order(spark, sf_dir, PROFILES)
    return run_replayed(UserTableKeeper, spark, profiles=profile_input).users()


def users_per_city_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users per city from a stream, with a restart; return the latest published counts."""
    profile_input = in_any_order(spark, sf_dir, PROFILES)
    return run_replayed(CityCounter, spark, profiles=profile_input).counts()


def _read_profile_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_archive(spark, sf_dir, PROFILES)
