"""Vectorized Hamming distance search over bit-sliced 64-bit fingerprints.

A *block* is 64 fingerprints transposed into bit planes: its word for plane b holds bit b of each
fingerprint, one per *lane*. A single XOR then compares one query bit against a whole block. The 64
distances are accumulated in a bit-sliced counter of a few words, updated by carry-save adders.
"""

from itertools import zip_longest

import numpy as np

from logtally.llm.arrays import enumerate_ranges

LANES = 64

_PLANES_PER_STEP = 8
_COMPARISONS_PER_BATCH = 1 << 14
_ALL_LANES = ~np.uint64(0)


def find_spanning_edges(
    cells: list[np.ndarray], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that span the connected components of each cell.

    Two fingerprints are adjacent if their Hamming distance is at most `radius`. Each fingerprint
    is compared with the blocks of those preceding it in its cell. The result links each one to the
    first member of its component, so there are fewer edges than fingerprints.
    """
    sizes = np.array([len(cell) for cell in cells])
    n_blocks = -(-sizes // LANES)
    first_block = np.repeat(np.cumsum(n_blocks) - n_blocks, sizes)
    rank = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fingerprints = np.concatenate(cells)
    padded = np.zeros(n_blocks.sum() * LANES, np.uint64)
    padded[first_block * LANES + rank] = fingerprints
    planes = to_bit_planes(padded)

    roots = np.arange(len(fingerprints))
    for query, block_no in enumerate_ranges(-(-rank // LANES), _COMPARISONS_PER_BATCH):
        n_preceding = np.minimum(rank[query] - block_no * LANES, LANES)
        lane_masks = _ALL_LANES >> (LANES - n_preceding).astype(np.uint64)
        blocks = first_block[query] + block_no
        comparison, lane = find_within_radius(
            planes, fingerprints[query], blocks, lane_masks, radius
        )
        matched = query[comparison]
        roots = _union_components(
            roots,
            matched,
            matched - rank[matched] + block_no[comparison] * LANES + lane,
        )
    is_non_root = roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose full blocks of fingerprints into 64-bit words indexed by plane and block."""
    planes = [
        np.packbits((fingerprints >> bit).astype(np.uint8) & 1, bitorder="little")
        for bit in range(64)
    ]
    return np.stack(planes).view("<u8")


def find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the comparison index and lane of each match within Hamming distance `radius`.

    Each query is compared with the lanes its mask selects in one block. Counters start `radius`
    below their maximum, so overflow means a lane exceeds the radius. A comparison exits early once
    all of its lanes have overflowed.
    """
    width = radius.bit_length()
    initial_count = (1 << width) - 1 - radius
    counter = [
        np.full_like(lane_masks, _ALL_LANES if initial_count >> i & 1 else 0)
        for i in range(width)
    ]
    comparisons = np.arange(len(queries))
    for first_plane in range(0, 64, _PLANES_PER_STEP):
        addends = [
            planes[bit][blocks] ^ -((queries >> bit) & 1)
            for bit in range(first_plane, first_plane + _PLANES_PER_STEP)
        ]
        for counter_bit in range(width):
            counter[counter_bit], addends = _carry_save_add(
                counter[counter_bit], addends
            )
        lane_masks = lane_masks & ~np.bitwise_or.reduce(addends)
        active = np.flatnonzero(lane_masks)
        comparisons, queries, blocks, lane_masks, *counter = (
            column[active]
            for column in (comparisons, queries, blocks, lane_masks, *counter)
        )
        if not len(comparisons):
            break
    hits = np.flatnonzero(
        np.unpackbits(lane_masks.astype("<u8").view(np.uint8), bitorder="little")
    )
    return comparisons[hits // LANES], hits % LANES


def _carry_save_add(sum_bits: np.ndarray, addends: list) -> tuple[np.ndarray, list]:
    """Add one-bit addends to a counter plane, two per full adder; return the sum and carries."""
    carries = []
    for first, second in zip_longest(addends[::2], addends[1::2], fillvalue=0):
        partial = sum_bits ^ first
        carries.append((sum_bits & first) | (partial & second))
        sum_bits = partial ^ second
    return sum_bits, carries


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components, compressing paths to the lowest index in each component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
