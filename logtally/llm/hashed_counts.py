"""Count hashed features in two text corpora."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import rows
from logtally.llm.corpus import text_bytes


def count_buckets(
    hash_features: Callable[[bytes], Iterable[np.ndarray]],
    n_buckets: int,
    **corpora: DataFrame
) -> DataFrame:
    """Return one row per non-empty ``bucket``, with a count column for each corpus.

    `hash_features` yields a text's bucket indices in one or more chunks. Each task pre-aggregates
    into a fixed-size array, so it shuffles at most one row per bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for (text,) in rows(batches):
            for buckets in hash_features(text):
                np.add.at(counts, buckets, 1)
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": non_empty, "n": counts[non_empty]})

    partial_counts = {
        name: df.select(text_bytes()).mapInArrow(
            count_partition, "bucket bigint, n bigint"
        )
        for name, df in corpora.items()
    }
    return sum_counts_by_side("bucket", partial_counts)


def sum_counts_by_side(
    key: str | list[str], partial_counts: dict[str, DataFrame]
) -> DataFrame:
    """Sum partial counts ``n`` by `key` into one column per corpus, with 0 for missing keys."""
    first, second = (
        counts.withColumn("side", F.lit(name))
        for name, counts in partial_counts.items()
    )
    totals = (
        F.sum(F.when(F.col("side") == name, F.col("n")).otherwise(0)).alias(name)
        for name in partial_counts
    )
    return first.unionByName(second).groupBy(key).agg(*totals)
