"""Word count jobs: streaming totals, a per-occurrence changelog, frequent words and batch counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain import words
from logtally.functions.wire import decode_long, encode_long
from logtally.operators.keyed import combine_by_sum
from logtally.operators.lookup import point_lookup
from logtally.operators.sketches import shrink_counters
from logtally.sources.connectors import OutputLog
from logtally.sources.records import POSITION_COLUMNS
from logtally.sources.store import Commit, Table
from logtally.streaming.application import Application, Batch
from logtally.streaming.keyed_state import StateLookup
from logtally.streaming.redeliveries import deduplicate_records
from logtally.streaming.saved_state import read_aggregate_state

TOTALS = Table("word_totals", "word string, occurrences bigint", keys=("word",))
COUNTERS = Table("counters", "word string, occurrences bigint")
WORDS_SEEN = Table("words_seen", "occurrences bigint")

TOTALS_LOG = OutputLog("word_totals", "msg_key string, msg_value binary")
WORD_CHANGELOG = OutputLog(
    "word_steps",
    "msg_key string, msg_value binary, partition_no int, log_offset bigint, word_pos int",
    order=("log_offset", "partition_no", "word_pos"),
)


class WordCounter(Application):
    """Publishes the new total of each word that a batch changed, as 8 big-endian bytes."""

    job = "word_counter"
    input_names = ("lines",)
    output_logs = (TOTALS_LOG,)

    def _start_queries(self) -> None:
        lines = deduplicate_records(self._records("lines"), "msg_value")
        totals = words.count_words(words.key_by_word(lines))
        self._each_batch(
            "totals",
            _to_records(totals, "occurrences"),
            lambda batch: batch.publish(TOTALS_LOG, batch.rows),
            output_mode="update",
        )

    def totals(self) -> DataFrame:
        """Return each word's latest published total, both decoded and as a hex string."""
        return self.output.read_last(self.spark, TOTALS_LOG).select(
            F.col("msg_key").alias("word"),
            decode_long(F.col("msg_value")).alias("occurrences"),
            F.lower(F.hex("msg_value")).alias("value_hex"),
        )

    def lookup(self, keys: Sequence[str]) -> DataFrame:
        """Look up word totals in the query's checkpointed state; null for an unseen word."""
        checkpoint = self.checkpoint("totals")
        totals = read_aggregate_state(
            self.spark, checkpoint, keys, TOTALS.schema, "value.count"
        )
        return point_lookup(totals, "word", keys)


class WordChangelog(Application):
    """Publishes a word's running count after each occurrence."""

    job = "word_changelog"
    input_names = ("lines",)
    output_logs = (WORD_CHANGELOG,)

    def _start_queries(self) -> None:
        records = self._records("lines")
        lines = deduplicate_records(records, *POSITION_COLUMNS, "msg_value")
        self._each_batch(
            "steps", lines, self._count, StateLookup(TOTALS, words.key_by_word(records))
        )

    def _count(self, batch: Batch) -> None:
        occurrences = words.key_by_word(batch.rows)
        changes = batch.merge(
            words.count_words(occurrences), combine_by_sum("occurrences")
        )
        previous_totals = changes.select("word", "previous.occurrences")
        batch.publish(
            WORD_CHANGELOG,
            _to_records(
                words.running_word_counts(occurrences, previous_totals), "running_count"
            ),
        )

    def steps(self) -> DataFrame:
        """Return every published count update, with the position of its word occurrence."""
        return self.output.read(self.spark, WORD_CHANGELOG).select(
            *POSITION_COLUMNS,
            "word_pos",
            F.col("msg_key").alias("word"),
            decode_long(F.col("msg_value")).alias("running_count"),
        )


class FrequentWords(Application):
    """Tracks heavy hitters with a fixed number of counters, regardless of vocabulary size."""

    job = "frequent_words"
    input_names = ("lines",)
    capacity = 2_000

    def _start_queries(self) -> None:
        lines = deduplicate_records(self._records("lines"), "msg_value")
        self._each_batch("summary", lines, self._summarize)

    def _summarize(self, batch: Batch) -> None:
        counts = batch.keep(words.count_words(words.key_by_word(batch.rows)))
        total = F.sum("occurrences").alias("occurrences")
        words_seen = batch.stored.read(WORDS_SEEN).unionByName(
            counts.select("occurrences")
        )
        batch.commit.replace(WORDS_SEEN, words_seen.agg(total))
        merged = (
            batch.stored.read(COUNTERS).unionByName(counts).groupBy("word").agg(total)
        )
        batch.commit.replace(
            COUNTERS, shrink_counters(merged, "occurrences", self.capacity)
        )

    def frequent(self, min_share: float) -> DataFrame:
        """Return all words with at least `min_share` of ``total_words``.

        Words just below the threshold may also be included. ``est_count`` never overestimates,
        and underestimates by less than ``total_words / capacity``.
        """
        if min_share * self.capacity < 1:
            raise ValueError(
                f"{self.capacity} counters cannot find a share of {min_share}"
            )
        snapshot = self.store("summary").snapshot()
        estimates = snapshot.read(COUNTERS).select(
            "word",
            F.col("occurrences").alias("est_count"),
            snapshot.read(WORDS_SEEN).scalar().alias("total_words"),
        )
        threshold = F.col("total_words") * (min_share - 1 / self.capacity)
        return estimates.filter(F.col("est_count") >= threshold)


def add_lines(commit: Commit, log: DataFrame) -> DataFrame:
    """Merge word counts from new records into `TOTALS`. Usable as a `catch_up` step."""
    return commit.merge(
        TOTALS,
        words.count_words(words.extract_word_occurrences(log)),
        combine_by_sum("occurrences"),
    )


def _to_records(counts: DataFrame, count_col: str) -> DataFrame:
    return counts.withColumns(
        {"msg_key": F.col("word"), "msg_value": encode_long(F.col(count_col))}
    )
