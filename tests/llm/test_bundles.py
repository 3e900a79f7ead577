import numpy as np
import pyarrow as pa
import pytest

from logtally.llm.bundles import pack, unpack

BOUNDARY_VALUES = sorted(
    {(1 << bits) + delta for bits in range(63) for delta in (-1, 0)} | {(1 << 63) - 1}
)


@pytest.mark.parametrize("n_buckets", [1, 33, 70_001])
@pytest.mark.parametrize(
    "keys", [[], [0], BOUNDARY_VALUES * 2], ids=["none", "zero", "edges"]
)
def test_pack_unpack_round_trips_rows_from_multiple_tasks(keys, n_buckets):
    columns = {"key": np.array(keys, np.int64), "value": np.array(keys[::-1], np.int64)}
    bundles = pack(columns, n_buckets)
    assert bundles["bucket"].to_pylist() == sorted({key % n_buckets for key in keys})
    task_batches = [
        bundles.append_column("task", pa.array(np.full(len(bundles), n)))
        for n in range(3)
    ]
    unpacked = unpack(pa.Table.from_batches(task_batches), [*columns], n_buckets)
    assert sorted(zip(unpacked["key"], unpacked["value"], unpacked["task"])) == sorted(
        (key, value, task) for key, value in zip(keys, keys[::-1]) for task in range(3)
    )


def test_dense_keys_with_small_counts_pack_to_under_three_bytes_per_row():
    keys = (1 << 41) + np.random.default_rng(0).integers(0, 1 << 26, 100_000)
    assert pack({"key": keys, "n": np.ones_like(keys)}, 51).nbytes < 3 * len(keys)
