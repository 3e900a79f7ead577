"""Corpus-wide deduplication of runs of consecutive lines, using winnowing.

A run *qualifies* if it has at least `min_lines` lines or `min_words` words. A line is removed if
and only if it is in a qualifying run that also occurs earlier, ordered by ``doc_id`` and line
number. Lines are compared after normalizing whitespace. Blank lines neither count towards a run
nor interrupt it, and are removed with it.

1. The shortest qualifying run from each line is a window, and its minimum line hash is a
   fingerprint (Schleimer et al., "Winnowing", 2003). Two copies of a qualifying run contain the
   same window, so they are guaranteed to share a fingerprint at the same offset.
2. Positions are joined on their fingerprint. Unmatched positions are dropped.
3. Each match is extended in both directions to the qualifying spans of up to `min_lines` lines
   that contain it. Duplicate spans are grouped by their 128-bit hash, which avoids pairwise
   comparisons even when millions of documents share a line.
4. Only the first occurrence of each span is kept. Overlapping duplicates are merged into runs.

Only hashes and positions are shuffled. Duplicate rows are treated as a single document and are not
deduplicated against each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, batch_by_size, rows
from logtally.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    WORD_PATTERN,
    document_key,
    join_decisions,
    text_bytes,
)
from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder

_LINE_INDEX_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, line_nos array<int>, words_before array<int>, "
    "hashes array<binary>, fingerprints array<struct<position:int,fingerprint:bigint>>"
)
_SPAN_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start int, end int, digest binary"
_LINES_PER_BATCH = 50_000


@dataclass(frozen=True)
class RunLengthThreshold:
    """Minimum length for a duplicate run to be removed; meeting either threshold is enough."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("min_lines and min_words must be positive")

    def long_ends(self, start: int, word_offsets: list[int]) -> list[int]:
        """Return the sorted end offsets of qualifying runs from `start`, up to `min_lines` long."""
        return [
            end
            for end in range(
                start + 1, min(start + self.min_lines + 1, len(word_offsets))
            )
            if end - start == self.min_lines
            or word_offsets[end] - word_offsets[start] >= self.min_words
        ]


def find_repeated_runs(
    docs: DataFrame, threshold: RunLengthThreshold = RunLengthThreshold()
) -> DataFrame:
    """Return each ``document`` that contains duplicates, with its sorted duplicate ``runs``.

    Each run is a zero-based line range from ``start`` (inclusive) to ``end`` (exclusive).
    """
    with scratch_folder(docs.sparkSession, "line-dedup") as scratch:
        line_index = materialize(_winnow(docs, threshold), f"{scratch}/outlines")
        matches = _find_matching_positions(line_index, f"{scratch}/shared")
        spans = materialize(
            _extend_matches(line_index, matches, threshold), f"{scratch}/stretches"
        )
        return materialize(
            _merge_spans(_find_duplicate_spans(spans, f"{scratch}/firsts"))
        )


def dedup_lines(
    docs: DataFrame, threshold: RunLengthThreshold = RunLengthThreshold()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_runs`` and ``n_removed_lines`` per row.

    Text without duplicate runs, including null text, is returned unchanged.
    """
    runs = F.coalesce("runs", F.array())
    n_lines = F.aggregate(
        runs, F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    texts = docs.select("doc_id", "text")
    return join_decisions(texts, find_repeated_runs(texts, threshold), "left").select(
        "row.doc_id",
        _remaining_text().alias("text"),
        F.size(runs).cast("long").alias("n_removed_runs"),
        n_lines.cast("long").alias("n_removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    threshold: RunLengthThreshold = RunLengthThreshold(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove duplicate runs from ``text`` and drop rows that lose all their words as a result.

    If given, `length_column` is updated to the new character count of each modified text.
    """
    is_unchanged = F.col("runs").isNull()
    remaining = F.col("remaining")
    row = F.col("row").withField("text", remaining)
    if length_column:
        n_chars = F.when(is_unchanged, row[length_column]).otherwise(
            F.length(remaining)
        )
        row = row.withField(length_column, n_chars)
    return (
        join_decisions(docs, find_repeated_runs(docs, threshold), "left")
        .withColumn("remaining", _remaining_text())
        .filter(is_unchanged | remaining.rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def _winnow(docs: DataFrame, threshold: RunLengthThreshold) -> DataFrame:
    line_index_type = arrow_type(_LINE_INDEX_SCHEMA)

    def winnow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            (document, *_build_line_index(text, threshold))
            for document, text in rows(batches)
        )
        for batch in batch_by_size(
            entries, lambda entry: len(entry[1]), _LINES_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, line_index_type))

    return docs.select(document_key(), text_bytes()).mapInArrow(
        winnow_partition, _LINE_INDEX_SCHEMA
    )


def _build_line_index(text: bytes, threshold: RunLengthThreshold) -> tuple:
    line_nos, word_counts, hashes = [], [], []
    for line_no, line in enumerate(text.split(b"\n")):
        if words := line.split():
            line_nos.append(line_no)
            word_counts.append(len(words))
            hashes.append(xxhash.xxh3_128_digest(b" ".join(words)))
    word_offsets = list(accumulate(word_counts, initial=0))
    min_positions = {
        min(range(start, ends[0]), key=hashes.__getitem__)
        for start in range(len(hashes))
        if (ends := threshold.long_ends(start, word_offsets))
    }
    fingerprints = [
        (i, int.from_bytes(hashes[i][8:], signed=True)) for i in sorted(min_positions)
    ]
    return line_nos, word_offsets, hashes, fingerprints


def _find_matching_positions(line_index: DataFrame, path: str) -> DataFrame:
    """Return each document's ``positions`` whose fingerprint was selected more than once."""
    positions = line_index.select("document", F.inline("fingerprints"))
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = lookup_join(
        positions,
        materialize(shared_fingerprints, path),
        ["fingerprint"],
        "inner",
        identity=["document", "position"],
    )
    return matched.groupBy("document").agg(F.collect_set("position").alias("positions"))


def _extend_matches(
    line_index: DataFrame, matches: DataFrame, threshold: RunLengthThreshold
) -> DataFrame:
    span_type = arrow_type(_SPAN_SCHEMA)

    def iter_spans(
        document, line_nos, word_offsets, hashes, positions
    ) -> Iterator[tuple]:
        span_bounds = {
            (start, end)
            for position in positions
            for start in range(max(position - threshold.min_lines + 1, 0), position + 1)
            for end in threshold.long_ends(start, word_offsets)
            if end > position
        }
        for start, end in span_bounds:
            digest = xxhash.xxh3_128_digest(b"".join(hashes[start:end]))
            yield document, line_nos[start], line_nos[end - 1] + 1, digest

    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (span for row in rows(batches) for span in iter_spans(*row))
        for batch in batch_by_size(spans, lambda _: 1, _LINES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, span_type))

    # Rows are deduplicated map-side before the join's shuffle, so each is extended only once.
    documents = line_index.drop("fingerprints").dropDuplicates(["document"])
    return documents.join(matches, "document").mapInArrow(
        extend_partition, _SPAN_SCHEMA
    )


def _find_duplicate_spans(spans: DataFrame, path: str) -> DataFrame:
    location = F.struct("document", "start")
    first_occurrences = (
        spans.groupBy("digest")
        .agg(F.min(location).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = lookup_join(
        spans,
        materialize(first_occurrences, path),
        ["digest"],
        "inner",
        identity=["document", "start"],
    )
    return (
        duplicates.filter(location != F.col("first"))
        .select("document", "start", "end")
        .distinct()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opens", run_start)
        .select("document", F.max("opens").over(window).alias("start"), "end")
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def _remaining_text() -> Column:
    """Return ``row.text`` with the line ranges in ``runs`` removed."""
    text = F.col("row.text").cast("string")
    runs = F.col("runs")

    def remove_runs(lines: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    deduped_text = F.transform(F.array(F.split(text, "\n")), remove_runs)[0]
    return F.when(runs.isNull(), text).otherwise(deduped_text)
