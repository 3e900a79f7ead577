"""Build a vocabulary of arbitrary size and encode texts as word IDs.

Texts are tokenized on ASCII whitespace. The most frequent words (the head) are broadcast, up to
the session's broadcast limit. The rest (the tail) stay in a table and are looked up with a join.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import batch_by_size
from logtally.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    text_bytes,
    text_or_empty,
)
from logtally.operators.sizing import broadcast_bytes, materialize
from logtally.sources.files import scratch_folder

UNKNOWN, START, END, _FIRST_WORD = range(4)

# Approximate memory used per broadcast word during a lookup, excluding the word's own bytes.
_WORD_OVERHEAD_BYTES = 20
_ROW_OVERHEAD_BYTES = 64
_TEXT_BATCH_BYTES = 4 << 20

EncodedTexts = Iterator[tuple[int | None, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in ID order (`head`), and the rest as ``word`` and ``word_id`` (`tail`)."""

    head: pa.Array
    tail: DataFrame
    n_words: int
    highest_id: int

    def __len__(self) -> int:
        return self.n_words

    def __iter__(self) -> Iterator[bytes]:
        yield from self.head.to_pylist()
        yield from (bytes(row.word) for row in self.tail.toLocalIterator())

    def ids(self) -> DataFrame:
        """Return every ``word_id``, including the `UNKNOWN`, `START` and `END` special tokens."""
        special_and_head_ids = self.tail.sparkSession.range(
            _FIRST_WORD + len(self.head)
        ).toDF("word_id")
        return special_and_head_ids.unionByName(self.tail.select("word_id"))


def build_vocabulary(
    texts: DataFrame, min_count: int, folder: str | None = None
) -> Vocabulary:
    """Build a vocabulary of words seen at least `min_count` times, storing the tail in `folder`."""
    spark = texts.sparkSession
    word = F.explode(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    ).alias("word")
    counts = texts.select(word).groupBy("word").agg(F.count("*").alias("n"))
    vocab_df = counts.filter(F.col("n") >= min_count).select(
        F.col("word").cast("binary"), "n"
    )
    with scratch_folder(spark, "vocabulary") as scratch:
        vocab_df = materialize(vocab_df, f"{scratch}/counts")
        size = F.octet_length("word") + _WORD_OVERHEAD_BYTES
        in_head = is_most_frequent(vocab_df, size, broadcast_bytes(spark))
        # Give more frequent words smaller IDs, which take fewer bytes in a shuffle.
        sort_keys = [("n", "descending"), ("word", "ascending")]
        head = (
            vocab_df.filter(in_head)
            .toArrow()
            .sort_by(sort_keys)["word"]
            .combine_chunks()
        )
        word_id = F.monotonically_increasing_id() + _FIRST_WORD + len(head)
        tail = materialize(
            vocab_df.filter(~in_head).select("word", word_id.alias("word_id")), folder
        )
    n_tail, max_tail_id = tail.agg(F.count("*"), F.max("word_id")).first()
    return Vocabulary(head, tail, len(head) + n_tail, max_tail_id or END + len(head))


def is_most_frequent(counts: DataFrame, size: Column, limit: int) -> Column:
    """Return a predicate for the rows with the highest ``n`` whose total size fits in `limit`."""
    frequency_class = F.floor(4 * F.log2(F.col("n") + 1)).alias("frequency_class")
    classes = sorted(
        counts.groupBy(frequency_class).agg(F.sum(size)).collect(), reverse=True
    )
    cumulative_sizes = np.cumsum([class_size for _, class_size in classes])
    selected = [
        class_id
        for (class_id, _), total in zip(classes, cumulative_sizes)
        if total <= limit
    ]
    return frequency_class.isin(selected)


@contextmanager
def encoder(vocabulary: Vocabulary) -> Iterator[Callable[..., DataFrame]]:
    """Yield ``map_encoded(docs, func, schema)``, whose results are only valid inside the context.

    It works like ``mapInArrow``, but `func` receives each row as a ``(doc_id, word_ids)`` pair.
    """
    spark = vocabulary.tail.sparkSession
    call_ids = count()
    head = spark.sparkContext.broadcast(vocabulary.head)
    has_tail = len(vocabulary) > len(vocabulary.head)

    def map_encoded(
        docs: DataFrame,
        func: Callable[[EncodedTexts], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
        if has_tail:
            texts = _with_tail_words(
                texts, head, vocabulary.tail, f"{scratch}/{next(call_ids)}"
            )
        return texts.mapInArrow(
            lambda batches: func(_encode_batches(batches, head.value)), schema
        )

    with scratch_folder(spark, "word-ids") as scratch:
        yield map_encoded
    head.destroy()


def _with_tail_words(
    texts: DataFrame, head: Broadcast, tail: DataFrame, folder: str
) -> DataFrame:
    """Add a ``tail`` column with the tail vocabulary entries needed to encode each text.

    Hash collisions are harmless: the colliding texts just share a longer list of entries.
    """

    def extract_non_head_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            words, row_indices = _tokenize(batch["text"])
            not_in_head = _lookup_word_ids(words.dictionary, head.value) == UNKNOWN
            positions = np.flatnonzero(not_in_head[words.indices.to_numpy()])
            packed_pairs = np.unique(
                row_indices[positions] << 32 | words.indices.to_numpy()[positions]
            )
            yield pa.record_batch(
                {
                    "text_hash": batch["text_hash"].take(packed_pairs >> 32),
                    "word": words.dictionary.take(packed_pairs & 0xFFFFFFFF),
                }
            )

    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    tail_entries = (
        texts.mapInArrow(extract_non_head_words, "text_hash bigint, word binary")
        .join(broadcast_if_small(tail), "word")
        .groupBy("text_hash")
        .agg(
            F.collect_set(F.struct(F.col("word").cast("string"), "word_id")).alias(
                "tail"
            )
        )
        .withColumn(
            "tail", F.col("tail").cast("array<struct<word:binary,word_id:bigint>>")
        )
    )
    return texts.join(
        broadcast_if_small(materialize(tail_entries, folder)), "text_hash", "left"
    )


def _encode_batches(batches: Iterator[pa.RecordBatch], head: pa.Array) -> EncodedTexts:
    for batch in _pieces(batches):
        words, row_indices = _tokenize(batch["text"])
        ids = _lookup_word_ids(words.dictionary, head)
        if "tail" in batch.schema.names:
            tail_words, tail_ids = batch["tail"].flatten().flatten()
            word_indices, tail_indices = _find_matching_indices(
                tail_words, words.dictionary
            )
            ids[word_indices] = tail_ids.to_numpy()[tail_indices]
        offsets = np.searchsorted(row_indices, np.arange(1, len(batch)))
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids[words.indices.to_numpy()], offsets),
        )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        ).tolist()
        for row_indices in batch_by_size(
            range(len(batch)), sizes.__getitem__, _TEXT_BATCH_BYTES
        ):
            yield batch.slice(row_indices[0], len(row_indices))


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words of all texts and each word's row index."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    return words.filter(is_nonempty).dictionary_encode(), row_indices[is_nonempty]


def _lookup_word_ids(distinct_words: pa.Array, head: pa.Array) -> np.ndarray:
    ids = np.full(len(distinct_words), UNKNOWN, np.int64)
    word_indices, head_indices = _find_matching_indices(head, distinct_words)
    ids[word_indices] = _FIRST_WORD + head_indices
    return ids


def _find_matching_indices(
    vocab_words: pa.Array, distinct_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `distinct_words` and `vocab_words` of the words present in both."""
    word_indices = pc.index_in(vocab_words, distinct_words).fill_null(-1).to_numpy()
    vocab_indices = np.flatnonzero(word_indices >= 0)
    return word_indices[vocab_indices], vocab_indices
