"""Compact encoding for shuffling many rows of small integers at a few bytes per row.

Each task buckets its rows by their first column, the key: ``bucket`` is the key modulo the number
of buckets. The rows of one bucket are packed into a single Spark row, a *bundle*, with the row
count in ``size`` and one binary value per column. Keys are delta-encoded, and all values are
stored as varints. Values must be non-negative.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BUCKETS_PER_PARTITION = 4
_VARINT_PAYLOAD_BITS = 7
_VARINT_START_FLAG = 1 << _VARINT_PAYLOAD_BITS


def bundle_schema(names: Sequence[str]) -> str:
    """Return the DDL schema for bundles of the given columns."""
    return ", ".join(
        ["bucket bigint", "size bigint", *(f"{name} binary" for name in names)]
    )


def bucket_count(spark: SparkSession, min_buckets: int) -> int:
    """Return a bucket count large enough to fill the shuffle partitions evenly.

    The count is odd so that every bit of a key affects its bucket.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_buckets, _BUCKETS_PER_PARTITION * n_partitions) | 1


def pack(columns: Mapping[str, np.ndarray], n_buckets: int) -> pa.RecordBatch:
    """Encode the rows as one bundle per non-empty bucket."""
    key, *value_names = columns
    quotients, buckets = np.divmod(columns[key], n_buckets)
    order = np.lexsort((quotients, buckets.astype(np.min_scalar_type(n_buckets))))
    quotients = quotients[order]
    buckets = buckets[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    bounds = np.append(starts, len(order))
    deltas = np.diff(quotients, prepend=0)
    deltas[starts] = quotients[starts]
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "size": np.diff(bounds),
            key: _encode_varints(deltas, bounds),
            **{
                name: _encode_varints(columns[name][order], bounds)
                for name in value_names
            },
        }
    )


def unpack(
    bundles: pa.Table, names: Sequence[str], n_buckets: int
) -> dict[str, np.ndarray]:
    """Decode the packed columns `names`, repeating any extra bundle columns for each row."""
    sizes = bundles["size"].to_numpy()
    columns = {name: _decode_varints(bundles[name]) for name in names}
    for name in bundles.drop_columns(["size", *names]).column_names:
        columns[name] = np.repeat(bundles[name].to_numpy(), sizes)
    # The prefix sums may overflow, but their differences within a bundle are still exact.
    prefix_sums = np.append(0, np.cumsum(columns[names[0]]))
    quotients = prefix_sums[1:] - np.repeat(
        prefix_sums[np.cumsum(sizes) - sizes], sizes
    )
    columns[names[0]] = quotients * n_buckets + columns.pop("bucket")
    return columns


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode values as little-endian 7-bit varints; the high bit marks each value's first byte."""
    shifts = range(0, int(values.max(initial=1)).bit_length(), _VARINT_PAYLOAD_BITS)
    lengths = np.ones(len(values), np.uint8)
    for shift in shifts[1:]:
        lengths += values >= 1 << shift
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8) | _VARINT_START_FLAG
    for byte_no, shift in enumerate(shifts[1:], 1):
        remaining = np.flatnonzero(lengths > byte_no)
        data[offsets[remaining] + byte_no] = (values[remaining] >> shift) & (
            _VARINT_START_FLAG - 1
        )
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    offsets = np.flatnonzero(data >= _VARINT_START_FLAG)
    lengths = np.diff(offsets, append=len(data))
    values = (data[offsets] - _VARINT_START_FLAG).astype(np.int64)
    for byte_no in range(1, lengths.max(initial=0)):
        remaining = np.flatnonzero(lengths > byte_no)
        values[remaining] |= (
            data[offsets[remaining] + byte_no].astype(np.int64)
            << _VARINT_PAYLOAD_BITS * byte_no
        )
    return values
