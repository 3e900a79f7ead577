"""Word counts over a text log.

Each line is lowercased and split on spaces. Punctuation, tabs and line breaks stay inside
words, and leading and interior empty tokens also count as words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.instants import SECONDS_PER_HOUR, interval_start, utc_date
from logtally.functions.text import split_words
from logtally.operators.ranking import top_per_group
from logtally.operators.scan import running_count, scan
from logtally.operators.sketches import distinct_sketch
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS

WORD_ORDER = (*LOG_ORDER, "word_pos")


def lowercase_values(records: DataFrame) -> DataFrame:
    """Convert each record's value to lowercase."""
    return records.withColumn("msg_value", F.lower("msg_value"))


def explode_words(records: DataFrame) -> DataFrame:
    """Explode each value into one row per ``word``, with a zero-based ``word_pos``."""
    words = F.posexplode(split_words(F.col("msg_value"))).alias("word_pos", "word")
    return records.select("*", words).drop("msg_value")


def key_by_word(records: DataFrame) -> DataFrame:
    """Explode a log or stream into one row per lowercase ``word``, which replaces the key."""
    return explode_words(lowercase_values(records)).drop("msg_key")


def has_words() -> Column:
    """Check whether a record's value has at least one word."""
    return split_words(F.col("msg_value")).isNotNull()


def extract_word_occurrences(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per word occurrence, deduplicating before the explode to shuffle fewer rows."""
    return key_by_word(log.select(*POSITION_COLUMNS, "msg_value", *columns).distinct())


def count_words(words: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each word in a table or stream."""
    return words.groupBy("word", *group_cols).agg(F.count("*").alias("occurrences"))


def running_word_counts(words: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add a per-word ``running_count`` to each occurrence, resuming from previous `totals`."""
    initial_counts = (
        None
        if totals is None
        else totals.withColumnRenamed("occurrences", "running_count")
    )
    # Probing for skew by word rather than by line also detects words repeated in a few long lines.
    scan_kwargs = {"start": initial_counts, "running_count": running_count()}
    return scan(words, ["word"], WORD_ORDER, identity=WORD_ORDER, **scan_kwargs)


def count_words_by_interval(
    log: DataFrame, seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return each word's count (``added``) and running total for every interval it occurs in."""
    words = extract_word_occurrences(
        log, interval_start(F.col("msg_ts"), seconds).alias("interval_start")
    )
    interval_counts = count_words(words, "interval_start").withColumnRenamed(
        "occurrences", "added"
    )
    # Skew is bounded: even a frequent word has only one row per interval here.
    word_window = Window.partitionBy("word").orderBy("interval_start")
    return interval_counts.withColumn("running_count", F.sum("added").over(word_window))


def top_words(totals: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent non-empty words, with rank (``place``) and ``word_share``."""
    totals = totals.filter(F.col("word") != "")
    order = [F.desc("occurrences"), F.asc("word")]
    share = F.col("occurrences") / totals.agg(F.sum("occurrences")).scalar()
    top = top_per_group(totals.orderBy(*order).limit(k), [], order, k)
    return top.select("place", "word", "occurrences", share.alias("word_share"))


def daily_trending_words(log: DataFrame, k: int) -> DataFrame:
    """Return each UTC day's top `k` non-empty words by day-over-day increase (``gain``)."""
    words = extract_word_occurrences(log, utc_date(F.col("msg_ts")).alias("log_date"))
    daily_counts = count_words(words.filter(F.col("word") != ""), "log_date")
    prev_day_window = (
        Window.partitionBy("word").orderBy(F.unix_date("log_date")).rangeBetween(-1, -1)
    )
    gain = F.col("occurrences") - F.coalesce(
        F.sum("occurrences").over(prev_day_window), F.lit(0)
    )
    trending = daily_counts.withColumn("gain", gain).filter(F.col("gain") > 0)
    top = top_per_group(trending, ["log_date"], [F.desc("gain"), "word"], k)
    return top.select("log_date", "place", "word", "occurrences", "gain")


def count_document_words(
    documents: DataFrame, text_col: str, group_col: str
) -> DataFrame:
    """Count ``occurrences`` and document frequency (``n_documents``) per `group_col` and word."""
    # Prepend each document's distinct words to its full word list. Both metrics then become simple
    # counts, which avoids shuffling (document, word) pairs.
    tokenized = documents.select(
        group_col, split_words(F.lower(text_col)).alias("words")
    )
    # Exploding an expression rather than a column stops Spark from inferring an empty-array filter,
    # which would tokenize every document a second time during the scan.
    entry = F.posexplode(F.concat("once", "words")).alias("entry_no", "word")
    entries = (
        tokenized.withColumn("once", F.array_distinct("words"))
        .withColumn("n_once", F.size("once"))
        .select(group_col, "n_once", entry)
    )
    is_distinct_entry = F.col("entry_no") < F.col("n_once")
    return entries.groupBy(group_col, "word").agg(
        F.count_if(~is_distinct_entry).alias("occurrences"),
        F.count_if(is_distinct_entry).alias("n_documents"),
    )


def vocabulary_growth(log: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts for each UTC day."""
    # Sketches ignore duplicates, so no deduplication is needed and only sketches are shuffled.
    words = key_by_word(
        log.select(utc_date(F.col("msg_ts")).alias("log_date"), "msg_value")
    )
    daily_sketches = words.groupBy("log_date").agg(
        distinct_sketch("word").alias("sketch")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("log_date"))
    return daily_sketches.select(
        "log_date",
        F.hll_sketch_estimate("sketch").alias("day_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_words"),
    )
