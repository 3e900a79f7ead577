"""Plans over ``text_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import words
from logtally.jobs.catch_up import (
    catch_up,
    committed_offsets,
    merge_action,
    run_until_caught_up,
)
from logtally.jobs.word_counter import (
    TOTALS,
    FrequentWords,
    WordChangelog,
    WordCounter,
    add_lines,
)
from logtally.operators.sizing import repartition_small_input
from logtally.sources.files import new_work_folder
from logtally.sources.records import POSITION_COLUMNS, read_archive, read_commits
from logtally.sources.store import Store, save_table
from logtally.streaming.replay import in_any_order, run_in_place, run_replayed

LINES = "text_lines"
LOOKUP_WORDS = ("va", "lo", "Va", "never seen", "")


def map_values_lower(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase every value in the text log, leaving the other columns unchanged."""
    return words.lowercase_values(read_archive(spark, sf_dir, LINES))


def flat_map_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each line into one row per word, preserving case and the line's key."""
    exploded = words.explode_words(read_archive(spark, sf_dir, LINES))
    return exploded.select("msg_key", *POSITION_COLUMNS, "word_pos", "word")


def word_rekey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split lines into lowercase words, keyed by word. Stateless, so duplicates are kept."""
    keyed = words.key_by_word(read_archive(spark, sf_dir, LINES))
    return keyed.select(*POSITION_COLUMNS, "msg_ts", "word_pos", "word")


def word_count(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the word totals table from the full log."""
    totals = words.count_words(
        words.extract_word_occurrences(read_archive(spark, sf_dir, LINES))
    )
    return save_table(totals, output)


def word_count_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count changelog: each occurrence with its word's running count."""
    return words.running_word_counts(
        words.extract_word_occurrences(read_archive(spark, sf_dir, LINES))
    )


def word_count_coalesced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest total of each changed word per hour rather than per occurrence."""
    hourly = words.count_words_by_interval(read_archive(spark, sf_dir, LINES))
    return hourly.withColumnRenamed("interval_start", "hour_start")


def word_count_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute word counts and document frequencies per language over long documents."""
    documents = read_archive(spark, sf_dir, "documents", "text string, lang string")
    return words.count_document_words(
        repartition_small_input(documents), "text", "lang"
    )


def word_top(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their share of all occurrences."""
    totals = words.count_words(
        words.extract_word_occurrences(read_archive(spark, sf_dir, LINES))
    )
    return words.top_words(totals, 100)


def word_trends_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top 10 words by day-over-day increase in count."""
    return words.daily_trending_words(read_archive(spark, sf_dir, LINES), 10)


def vocabulary_growth_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct words to track the word counter's state growth."""
    return words.vocabulary_growth(read_archive(spark, sf_dir, LINES))


def word_count_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the totals as of the word counter's committed offsets, then merge in the new lines."""
    log = read_archive(spark, sf_dir, LINES)
    store = Store(spark, new_work_folder(spark, "word-totals"))
    committed = committed_offsets(read_commits(spark, sf_dir), WordCounter.job, LINES)
    catch_up(store, log, add_lines, until=committed)
    previous_totals = store.read(TOTALS).withColumnRenamed("occurrences", "old")
    run_until_caught_up(catch_up, store, log, add_lines)
    return (
        store.read(TOTALS)
        .join(previous_totals, "word", "left")
        .select(
            "word",
            F.coalesce("old", F.lit(0)).alias("count_before"),
            "occurrences",
            merge_action("old", "occurrences"),
        )
    )


def word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming word counter across a restart and return the latest published totals."""
    return run_replayed(
        WordCounter, spark, lines=in_any_order(spark, sf_dir, LINES)
    ).totals()


def word_count_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the word counter, then look up words in its checkpointed state."""
    return run_in_place(WordCounter, spark, sf_dir, lines=LINES).lookup(LOOKUP_WORDS)


def word_count_changelog_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream every word count update across a restart and return the published changelog."""
    return run_replayed(
        WordChangelog, spark, lines=read_archive(spark, sf_dir, LINES)
    ).steps()


def word_heavy_hitters_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words that make up at least 0.2% of the stream, using fixed-size state."""
    tracker = run_replayed(
        FrequentWords, spark, lines=read_archive(spark, sf_dir, LINES)
    )
    return tracker.frequent(min_share=0.002)
