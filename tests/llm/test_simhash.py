import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from logtally.llm import queries
from logtally.llm.bit_slices import to_bit_planes, find_within_radius
from logtally.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from logtally.operators.sizing import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
    table,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_random_walk_fingerprints(rng, n_walks, n_steps, max_bit_flips):
    fingerprints = set()
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            bits = rng.sample(range(64), rng.randint(1, max_bit_flips))
            fingerprints.add(value := value ^ sum(1 << bit for bit in bits))
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30, 63])
def test_bit_sliced_counters_match_popcounts(radius):
    fingerprints = generate_random_walk_fingerprints(random.Random(radius), 4, 40, 3)[
        :128
    ]
    queries = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], 128)
    lane_masks = np.full(256, UINT64_MASK, np.uint64)
    comparison_idx, lane_idx = find_within_radius(
        to_bit_planes(fingerprints), queries, blocks, lane_masks, radius
    )
    expected = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert list(comparison_idx * 64 + lane_idx) == list(np.flatnonzero(expected))


@pytest.mark.parametrize("n_fingerprints", [0, 10**8, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(n_fingerprints):
    masks = bucket_masks(n_fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert (
        n_fingerprints >> min((mask & UINT64_MASK).bit_count() for mask in masks)
        < 10_000
    )


@pytest.mark.parametrize("tile_size", [70, 2], ids=["tiled", "refined"])
def test_splitting_skewed_buckets_preserves_connected_components(
    either_spark, tile_size
):
    walk_fingerprints = generate_random_walk_fingerprints(random.Random(1), 8, 40, 5)
    skewed_fingerprints = generate_random_walk_fingerprints(
        random.Random(2), 400, 1, 1
    ) & np.uint64(0x318C6318C6318C63)
    fingerprints = (
        np.unique([*walk_fingerprints, *skewed_fingerprints]).view(np.int64).tolist()
    )
    fingerprints_df = materialize(
        table(either_spark, "fingerprint bigint", zip(fingerprints))
    )
    edges = link_fingerprints(fingerprints_df, radius=4, tile_size=tile_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(either_spark):
    rng, rows = random.Random(3), [(n, "Many  COPIES") for n in range(500, 600)]
    for start_id in range(0, 60, 20):
        words = generate_text(rng, 300).split()
        for doc_id in rng.sample(range(start_id, start_id + 20), 20):
            words[rng.randrange(300)] = "edit"
            rows.append((doc_id, " ".join(words)))
    rows += [(499, "many\tcopies"), *EDGE_CASE_DOCUMENTS]
    fingerprints = {row: reference_simhash(row[1]) for row in rows}
    groups = find_connected_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 4)
    )
    canonical_rows = {
        row: min(
            other
            for other in fingerprints
            if fingerprints[other] in groups[fingerprints[row]]
        )
        for row in rows
    }
    assert max(map(len, groups.values())) > 5

    docs = create_documents_df(either_spark, rows)
    actual = near_duplicate_groups(docs).collect()
    assert sort_rows(
        (doc_id, value & UINT64_MASK, group) for doc_id, value, group in actual
    ) == sort_rows((row[0], fingerprints[row], canonical_rows[row][0]) for row in rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df["doc_id", "text"].collect()) == sort_rows(
        set(canonical_rows.values())
    )


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_sample_groups_match_all_pairs_comparison(spark, usual_archive):
    rows = queries.simhash_groups(spark, usual_archive).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    groups = find_connected_components(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 4)
    )
    for row in rows:
        group = groups[fingerprints[row.doc_id]]
        assert row.component_id == min(
            doc_id for doc_id in fingerprints if fingerprints[doc_id] in group
        )
