"""Helpers for vectorized, memory-bounded processing within a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type or schema to an Arrow type. Call only on the driver."""
    return to_arrow_type(DataType.fromDDL(ddl))


def values(column: pa.Array) -> Iterator:
    """Lazily convert a column's values to Python objects, one at a time."""
    return (value.as_py() for value in column)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a task's record batches as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as it reaches `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += max(size_fn(item), 1)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def enumerate_ranges(
    sizes: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(i, j)`` with ``j < sizes[i]`` as two arrays, up to `chunk_size` at a time."""
    ends, total = np.cumsum(sizes), int(sizes.sum())
    for start in range(0, total, chunk_size):
        flat_indices = np.arange(start, min(start + chunk_size, total))
        range_indices = np.searchsorted(ends, flat_indices, side="right")
        yield range_indices, flat_indices - ends[range_indices] + sizes[range_indices]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(tokens: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each n from 1 to `max_n`. The high bits are the best mixed."""
    hashes = tokens * _HASH_MULTIPLIER
    yield hashes
    for offset in range(1, max_n):
        prefix_hashes = hashes[:-1]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 29)) + tokens[offset:]
        ) * _HASH_MULTIPLIER
        yield hashes
