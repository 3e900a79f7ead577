"""Favourite colour counter: aggregates a user table into per-colour counts, with retractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import colors
from logtally.functions.wire import decode_long, encode_long
from logtally.operators.keyed import (
    combine_by_sum,
    compute_count_deltas,
    keep_newest,
    drop_noop_changes,
)
from logtally.operators.lookup import point_lookup
from logtally.sources.connectors import OutputLog
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS, POSITION_SCHEMA
from logtally.sources.store import Commit, Table
from logtally.streaming.application import Application, Batch, Settings
from logtally.streaming.keyed_state import StateLookup
from logtally.streaming.redeliveries import deduplicate_records

FAVORITES = Table(
    "favorites",
    f"user_name string, color string, {POSITION_SCHEMA}",
    keys=("user_name",),
)
COUNTS = Table("color_counts", "color string, n_users bigint", keys=("color",))
REJECTS = Table("rejects", f"{POSITION_SCHEMA}, msg_value string, reason string")

VOTES_LOG = OutputLog(
    "votes",
    f"msg_key string, msg_value string, {POSITION_SCHEMA}, msg_ts timestamp",
    LOG_ORDER,
)
COUNTS_LOG = OutputLog("color_counts", "msg_key string, msg_value binary")
COLOR_CHANGELOG = OutputLog(
    "color_steps",
    f"msg_key string, msg_value binary, {POSITION_SCHEMA}, step_no int, user_name string",
    order=("log_offset", "partition_no", "step_no"),
)


class _VoteReader(Application):
    input_names = ("votes",)

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        allowed: Sequence[str] = colors.ALLOWED_COLORS,
    ):
        super().__init__(spark, settings)
        self.allowed = tuple(allowed)

    def _publish_votes(self, batch: Batch) -> DataFrame:
        """Store the batch's rejected records, then publish and return its valid votes."""
        records = batch.keep(batch.rows)
        batch.commit.append(REJECTS, colors.extract_rejects(records, self.allowed))
        votes = colors.extract_votes(records, self.allowed)
        keyed_votes = votes.withColumnsRenamed(
            {"user_name": "msg_key", "color": "msg_value"}
        )
        batch.publish(VOTES_LOG, keyed_votes)
        return votes


class _ColorCounterBase(Application):
    """Maintains `FAVORITES` in Spark state and `COUNTS` in an externally readable store."""

    def _publish_counts(self, batch: Batch, votes: DataFrame) -> None:
        user_changes = batch.merge(colors.get_latest_favorites(votes), keep_newest)
        count_changes = _apply_count_deltas(batch.commit, user_changes, votes)
        batch.publish(COUNTS_LOG, _to_records(drop_noop_changes(count_changes)))

    def users(self) -> DataFrame:
        """Return the current ``color`` for each ``user_name`` that has one."""
        favorites = FAVORITES.newest(self.changelog("counts").read(FAVORITES.schema))
        return favorites.select("user_name", "color").dropna()

    def counts(self) -> DataFrame:
        """Return the latest published ``n_users`` for each ``color``."""
        return _from_records(self.output.read_last(self.spark, COUNTS_LOG))

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """Look up the stored ``n_users`` by colour; null if a colour never received a vote."""
        return point_lookup(self.store("counts").read(COUNTS), "color", keys)


class ColorCounter(_VoteReader, _ColorCounterBase):
    """Publishes each colour's user count whenever a batch changes it.

    Also publishes valid votes keyed by user and writes rejected records to its store. Changing
    the `allowed` colours affects only subsequent votes, unless the application is reset.
    """

    job = "color_counter"
    output_logs = (VOTES_LOG, COUNTS_LOG)

    def _start_queries(self) -> None:
        records = self._records("votes")
        self._each_batch(
            "counts",
            deduplicate_records(records, *POSITION_COLUMNS, "msg_ts", "msg_value"),
            lambda batch: self._publish_counts(batch, self._publish_votes(batch)),
            StateLookup(FAVORITES, colors.extract_votes(records, self.allowed)),
        )


class VotePublisher(_VoteReader):
    """Publishes each valid vote once, with the user as its key and the colour as its value."""

    job = "vote_publisher"
    output_logs = (VOTES_LOG,)

    def _start_queries(self) -> None:
        records = deduplicate_records(
            self._records("votes"), *POSITION_COLUMNS, "msg_ts", "msg_value"
        )
        self._each_batch("votes", records, self._publish_votes)


class VoteTopicCounter(_ColorCounterBase):
    """Reads a topic of colours keyed by user as an upsert table, and publishes its counts.

    The topic's own offsets determine each user's latest record; a null value is a tombstone.
    """

    job = "vote_topic_counter"
    input_names = ("votes",)
    output_logs = (COUNTS_LOG,)

    def _start_queries(self) -> None:
        keyed_records = self._records("votes").dropna(subset="msg_key")
        votes = keyed_records.select("msg_key", "msg_value", *POSITION_COLUMNS).toDF(
            *FAVORITES.columns
        )
        self._each_batch(
            "counts",
            votes,
            lambda batch: self._publish_counts(batch, batch.rows),
            StateLookup(FAVORITES, votes),
        )


class ColorChangelog(_VoteReader):
    """Publishes a colour's running count after each retraction and addition."""

    job = "color_changelog"
    output_logs = (COLOR_CHANGELOG,)

    def _start_queries(self) -> None:
        # A redelivered vote is never newer than the user's current favourite, so
        # `with_previous_color` drops it.
        votes = colors.extract_votes(self._records("votes"), self.allowed)
        self._each_batch("steps", votes, self._count, StateLookup(FAVORITES, votes))

    def _count(self, batch: Batch) -> None:
        votes = batch.rows
        user_changes = batch.merge(colors.get_latest_favorites(votes), keep_newest)
        count_changes = _apply_count_deltas(batch.commit, user_changes, votes)
        previous_favorites = user_changes.dropna(subset="previous").select(
            "user_name", "previous.*"
        )
        transitions = batch.keep(colors.with_previous_color(votes, previous_favorites))
        running_counts = colors.running_color_counts(
            transitions, count_changes.select("color", "previous.n_users")
        )
        batch.publish(COLOR_CHANGELOG, _to_records(running_counts))

    def steps(self) -> DataFrame:
        """Return every published count update, with its vote's log position and user."""
        published = self.output.read(self.spark, COLOR_CHANGELOG)
        return _from_records(published, *POSITION_COLUMNS, "step_no", "user_name")


def upsert_votes(commit: Commit, votes: DataFrame) -> DataFrame:
    """Upsert votes into `FAVORITES`, update `COUNTS` and return the count changes."""
    user_changes = commit.merge(
        FAVORITES, colors.get_latest_favorites(votes), keep_newest
    )
    return _apply_count_deltas(commit, user_changes, votes)


def add_statements(commit: Commit, log: DataFrame) -> DataFrame:
    """Extract votes from new records and upsert them. Usable as a `catch_up` step."""
    return upsert_votes(commit, colors.extract_votes(log))


def _apply_count_deltas(
    commit: Commit, user_changes: DataFrame, votes: DataFrame
) -> DataFrame:
    deltas = compute_count_deltas(user_changes, "color", "n_users", named=votes)
    return commit.merge(COUNTS, deltas, combine_by_sum("n_users"))


def _to_records(counts: DataFrame) -> DataFrame:
    value = encode_long(F.col("n_users"))
    return counts.withColumns({"msg_key": F.col("color"), "msg_value": value})


def _from_records(records: DataFrame, *columns: str) -> DataFrame:
    n_users = decode_long(F.col("msg_value")).alias("n_users")
    return records.select(*columns, F.col("msg_key").alias("color"), n_users)
