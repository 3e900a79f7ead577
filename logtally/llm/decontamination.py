"""Detect and remove benchmark-contaminated documents using the positional index.

A benchmark has ``item_id`` and ``text`` columns. Each sliding window of `window` words in an item
is run as a phrase query; shorter items are queried in full. Items with no words match nothing, and
rows that share an id are treated as one item. An item with a null id still contributes matched
words, but the item itself is not counted or listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.corpus import broadcast_if_small, join_decisions
from logtally.llm.phrase_index import build_index, document_lengths, search
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

DEFAULT_WINDOW_SIZE = 10


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words in a match) and sorted ``item_ids`` per row.

    `slop` is the maximum number of extra words allowed between the words of a matching window.
    """
    with scratch_folder(docs.sparkSession, "decontamination") as scratch:
        index = build_index(docs, f"{scratch}/index")
        matches = search(
            index, benchmark, window=window, slop=slop, folder=f"{scratch}/matches"
        )
        hits = materialize(_aggregate_matches(matches), f"{scratch}/hits")
        report = document_lengths(index).join(
            broadcast_if_small(hits), "document", "left"
        )
        return materialize(
            report.select(
                "document.doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of `docs` that match no window of any benchmark item."""
    with scratch_folder(docs.sparkSession, "decontamination") as scratch:
        index = build_index(docs, f"{scratch}/index")
        matches = search(
            index, benchmark, window=window, slop=slop, folder=f"{scratch}/matches"
        )
        contaminated = materialize(matches.select("document").distinct())
    return join_decisions(docs, contaminated, "left_anti").select("row.*")


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matched word counts and item ids per document, counting overlaps only once."""
    preceding_spans = (
        Window.partitionBy("document")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.col("end") - F.greatest("start", F.max("end").over(preceding_spans))
    # Deduplicate first so that spans from duplicate rows are not all shuffled to one task.
    return (
        matches.distinct()
        .withColumn("new_words", F.greatest(new_words, F.lit(0)))
        .groupBy("document")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
