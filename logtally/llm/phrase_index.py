"""A positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document, as in a search cluster. Each row is a *shard*: a set of whole
documents, their terms, and for each term the sorted positions at which it occurs. A frequent term
is thus spread over all shards, and neither building nor searching shuffles the index.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import arrow_type, enumerate_ranges, batch_by_size, rows
from logtally.llm.corpus import DOCUMENT_KEY_TYPE, document_key, text_bytes
from logtally.operators.sizing import materialize
from logtally.sources.files import (
    list_names_descending,
    scratch_folder,
    new_work_folder,
)
from logtally.sources.records import create_small_df

INDEX_SCHEMA = (
    f"documents array<{DOCUMENT_KEY_TYPE}>, lengths array<int>, "
    "terms array<binary>, postings array<array<int>>"
)
MATCH_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, item_id string, start bigint, end bigint"

_BLOCK_SCHEMA = "block binary"
_SEPARATORS_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_CANDIDATE_BATCH_SIZE = 1 << 18
_ROW_OVERHEAD_BYTES = 32
_POSITION_SENTINEL = 1 << 31


def words_of(text: bytes) -> list[bytes]:
    """Tokenize a text into the normalized words used for indexing and search."""
    return text.translate(_SEPARATORS_TO_SPACE).split()


def build_index(docs: DataFrame, folder: str, shard_bytes: int = 2 << 20) -> DataFrame:
    """Build the inverted index of `docs`, write it to the new `folder`, and return it.

    A shard covers about `shard_bytes` of text; longer documents are never split across shards.
    """
    key_type = arrow_type(DOCUMENT_KEY_TYPE)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_rows in batch_by_size(rows(batches), _row_bytes, shard_bytes):
            keys, texts = zip(*shard_rows)
            yield _build_shard(pa.array(keys, key_type), texts)

    shards = docs.select(document_key(), text_bytes()).mapInArrow(
        build_shards, INDEX_SCHEMA
    )
    # Rows are large and their values distinct: keep row groups small and skip dictionary encoding.
    parquet_options = {
        "compression": "zstd",
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**parquet_options).parquet(folder)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(folder)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``document`` and ``n_words`` for each indexed row, without reading any postings."""
    entries = index.select(F.inline(F.arrays_zip("documents", "lengths")))
    return entries.select(
        F.col("documents").alias("document"),
        F.col("lengths").cast("long").alias("n_words"),
    )


def search(
    index: DataFrame,
    items: DataFrame,
    *,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = 2 << 20,
    folder: str | None = None,
) -> DataFrame:
    """Find all matches of each item (``item_id``, ``text``) and materialize them under `folder`.

    An item is one phrase or, if `window` is set, one phrase per sliding window of that many words.
    A shorter item is one phrase, and an item without words matches nothing. A phrase matches where
    its words appear in order with at most `slop` other words among them, in a span that contains
    no shorter match. ``start`` (inclusive) and ``end`` (exclusive) are zero-based word offsets in
    the document. Overlapping matches of an item are merged into one span.

    Executors convert the items into phrase blocks, each from about `block_bytes` of text, and write
    them to storage. Blocks are broadcast one at a time, and each requires one scan of the index.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("window must be positive, and slop must not be negative")
    spark = index.sparkSession
    folder = folder or new_work_folder(spark, "matches")
    match_dfs = [create_small_df(spark, [], MATCH_SCHEMA)]
    with scratch_folder(spark, "phrases") as scratch_dir:
        blocks_dir = f"{scratch_dir}/blocks"
        _write_phrase_blocks(items, window, block_bytes, blocks_dir)
        partition_names = (
            name
            for name in list_names_descending(spark, blocks_dir)
            if name.startswith("block_id=")
        )
        for block_idx, name in enumerate(partition_names):
            block_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{blocks_dir}/{name}")
            block = spark.sparkContext.broadcast(block_df.first().block)
            match_dfs.append(
                materialize(_search_block(index, block, slop), f"{folder}/{block_idx}")
            )
            block.destroy()
    return reduce(DataFrame.unionByName, match_dfs)


def _row_bytes(row: tuple) -> int:
    return len(row[1]) + _ROW_OVERHEAD_BYTES


def _build_shard(keys: pa.Array, texts: tuple[bytes, ...]) -> pa.RecordBatch:
    words = [pa.array(words_of(text), pa.binary()) for text in texts]
    encoded = pa.concat_arrays(words).dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    positions = np.argsort(term_ids, kind="stable").astype(np.int32)
    offsets = np.append(0, np.cumsum(np.bincount(term_ids))).astype(np.int32)
    columns = {
        "documents": keys,
        "lengths": pa.array(map(len, words), pa.int32()),
        "terms": encoded.dictionary,
        "postings": pa.ListArray.from_arrays(offsets, pa.array(positions)),
    }
    return _to_single_row_batch(columns)


def _to_single_row_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in columns.items()
        }
    )


def _write_phrase_blocks(
    items: DataFrame, window: int | None, block_bytes: int, folder: str
) -> None:
    """Build phrase blocks on the executors and write each to its own partition under `folder`."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_rows = rows(batch.select(["item_id", "text"]) for batch in batches)
        for group in batch_by_size(bucket_rows, _row_bytes, block_bytes):
            yield pa.record_batch(
                {"block": [_serialize_block(*_build_phrase_block(group, window))]}
            )

    search_items = items.select(F.col("item_id").cast("string"), text_bytes())
    n_bytes = (
        search_items.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    # Even a small block costs a full index scan, so derive the block count from the total item size
    # rather than the input partitioning. Each hash bucket targets slightly less than one block.
    n_buckets = int(n_bytes / (0.9 * max(block_bytes, _ROW_OVERHEAD_BYTES))) + 1
    bucketed = search_items.withColumn(
        "share", F.pmod(F.hash("item_id"), F.lit(n_buckets))
    )
    blocks = bucketed.groupBy("share").applyInArrow(build_blocks, _BLOCK_SCHEMA)
    blocks_with_id = blocks.withColumn("block_id", F.monotonically_increasing_id())
    blocks_with_id.write.partitionBy("block_id").parquet(folder)


def _build_phrase_block(items: list[tuple], window: int | None) -> tuple:
    """Return item ids, terms, and one matrix of (item index, term ids...) per phrase length."""
    item_indices = {}
    vocabulary = {}
    phrases_by_length = defaultdict(list)
    for item_id, text in items:
        term_ids = [
            vocabulary.setdefault(word, len(vocabulary)) for word in words_of(text)
        ]
        if term_ids:
            length = min(window or len(term_ids), len(term_ids))
            phrases = sliding_window_view(np.array(term_ids, np.int32), length)
            item_idx = item_indices.setdefault(item_id, len(item_indices))
            phrases_by_length[length].append(np.insert(phrases, 0, item_idx, axis=1))
    matrices = [
        np.unique(np.concatenate(parts), axis=0) for parts in phrases_by_length.values()
    ]
    return (
        pa.array(list(item_indices), pa.string()),
        pa.array(list(vocabulary), pa.binary()),
        matrices,
    )


def _serialize_block(
    item_ids: pa.Array, terms: pa.Array, matrices: list[np.ndarray]
) -> bytes:
    """Serialize a block as one Arrow row, flattening each matrix to a column named by its width."""
    flattened = {str(matrix.shape[1]): pa.array(matrix.ravel()) for matrix in matrices}
    row = _to_single_row_batch({"item_ids": item_ids, "terms": terms, **flattened})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema) as stream:
        stream.write(row)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: bytes) -> tuple:
    row = pa.ipc.open_stream(block).read_next_batch()
    widths = row.schema.names[2:]
    matrices = [
        row[width].values.to_numpy().reshape(-1, int(width)) for width in widths
    ]
    return row["item_ids"].values, row["terms"].values, matrices


def _search_block(index: DataFrame, block: Broadcast, slop: int) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, matrices = _deserialize_block(block.value)
        for batch in batches:
            for shard in zip(*batch.columns):
                documents, lengths, shard_terms, posting_lists = (
                    cell.values for cell in shard
                )
                postings = _Postings(
                    posting_lists.take(pc.index_in(terms, shard_terms))
                )
                doc_offsets = np.append(0, np.cumsum(lengths.to_numpy()))
                item_idx, start, end = _find_item_spans(
                    postings, matrices, doc_offsets, slop
                )
                doc_idx = np.searchsorted(doc_offsets, start, side="right") - 1
                yield pa.record_batch(
                    {
                        "document": documents.take(doc_idx),
                        "item_id": item_ids.take(item_idx),
                        "start": start - doc_offsets[doc_idx],
                        "end": end - doc_offsets[doc_idx],
                    }
                )

    return index.select("documents", "lengths", "terms", "postings").mapInArrow(
        search_shards, MATCH_SCHEMA
    )


class _Postings:
    """A shard's postings for the query terms, as one sorted array of ``term << 32 | position``."""

    def __init__(self, posting_lists: pa.ListArray):
        self.sizes = (
            pc.list_value_length(posting_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.positions = posting_lists.flatten().to_numpy()
        keys = (
            np.repeat(np.arange(len(posting_lists)) << 32, self.sizes) + self.positions
        )
        self.keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])

    def first_from(self, term_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= `position`, or `_POSITION_SENTINEL` if none."""
        base_key = term_id.astype(np.int64) << 32
        next_key = self.keys[np.searchsorted(self.keys, base_key + position)]
        return np.minimum(next_key - base_key, _POSITION_SENTINEL)

    def last_before(self, term_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's last position < `position`, or -1 if none."""
        base_key = term_id.astype(np.int64) << 32
        return np.maximum(
            self.keys[np.searchsorted(self.keys, base_key + position) - 1] - base_key,
            -1,
        )


def _find_item_spans(
    postings: _Postings, matrices: list[np.ndarray], doc_offsets: np.ndarray, slop: int
) -> np.ndarray:
    """Return item indices, starts and ends of a shard's matches that lie within one document."""
    spans = [np.empty((3, 0), np.int64)]
    for matrix in matrices:
        for phrase_idx, start, end in _intersect_postings(
            postings, matrix[:, 1:], slop
        ):
            in_doc = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, side="right")]
            )
            spans.append(
                _merge_overlaps(
                    np.stack([matrix[phrase_idx, 0], start, end])[:, in_doc]
                )
            )
    return _merge_overlaps(np.concatenate(spans, axis=1))


def _intersect_postings(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple]:
    """Generate candidates from each phrase's rarest term; filter by the others, rarest first."""
    length = phrases.shape[1]
    by_frequency = np.argsort(postings.sizes[phrases], axis=1, kind="stable")
    rarest_terms = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
    for phrase_idx, posting_idx in enumerate_ranges(
        postings.sizes[rarest_terms], _CANDIDATE_BATCH_SIZE
    ):
        start = (
            postings.positions[postings.firsts[rarest_terms[phrase_idx]] + posting_idx]
            - by_frequency[phrase_idx, 0]
        )
        for rank in range(1, length):
            offset = by_frequency[phrase_idx, rank]
            next_position = postings.first_from(
                phrases[phrase_idx, offset], start + offset - slop
            )
            within_slop = next_position <= start + offset + slop
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            if not len(phrase_idx):
                break
        if slop:
            yield _find_shortest_spans(
                postings, phrases, phrase_idx, by_frequency[phrase_idx, 0], start, slop
            )
        else:
            yield phrase_idx, start, start + length


def _find_shortest_spans(
    postings: _Postings,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    anchor_offset: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple:
    """Find minimal spans: scan from the rarest term to the last, back to the first, and forward."""
    length = phrases.shape[1]

    def scan_forward(position: np.ndarray, from_offset: np.ndarray | int) -> np.ndarray:
        for offset in range(1, length):
            next_position = postings.first_from(
                phrases[phrase_idx, offset], position + 1
            )
            position = np.where(offset > from_offset, next_position, position)
        return position

    span_start = scan_forward(start + anchor_offset, anchor_offset)
    for offset in reversed(range(length - 1)):
        span_start = postings.last_before(phrases[phrase_idx, offset], span_start)
    span_end = scan_forward(span_start, 0) + 1
    is_match = (span_start >= 0) & (span_end - span_start <= length + slop)
    return phrase_idx[is_match], span_start[is_match], span_end[is_match]


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    if not spans.size:
        return spans
    item_idx, start, end = spans[:, np.lexsort((spans[1], spans[0]))]
    running_max_end = np.maximum.accumulate((item_idx << 32) + end)
    group_starts = np.flatnonzero(
        (item_idx << 32) + start >= np.append(0, running_max_end[:-1])
    )
    return np.stack(
        [
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
