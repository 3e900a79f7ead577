"""Near-duplicate detection by SimHash, with an exact bit-sliced Hamming distance search.

Fingerprints are deduplicated first, so exact copies add no comparisons. They are then bucketed
with no false negatives: the 64 bits are split into blocks, and two fingerprints within the radius
differ in at most that many blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling",
2007). Oversized buckets are split again in the same way. Other large buckets are split into a few
tiles, so that each tile pair is a unit of work of bounded size. Tasks compare bit planes
(`bit_slices`) and emit only spanning edges, from which connected components are computed.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import batch_by_size, values
from logtally.llm.bit_slices import LANES, find_spanning_edges
from logtally.llm.corpus import document_key, join_decisions, text_bytes
from logtally.operators.components import connected_components
from logtally.operators.lookup import lookup_join
from logtally.operators.sizing import materialize, removes_its_stages, stages
from logtally.sources.files import scratch_folder

SHINGLE_WORDS = 4
RADIUS = 4

_SEED = 42
_BUCKET_COLUMNS = ("mask", "key")
_MAX_TILES = 8
_HASH_BATCH_SIZE = 1 << 15
_LANE_BATCH_SIZE = 1 << 17
# Approximate cost of shuffling one row, measured in bit-sliced comparisons.
_COMPARISONS_PER_ROW = 1000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, so a tie gives 0.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    is a single shingle, and a text without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in values(texts)], pa.int64()
        )

    return simhash(text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, where edges connect
    fingerprints within Hamming distance `radius`. It is null only if all ids in the group are null.
    Texts without words form one group.
    """
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        members = _assign_groups(docs, shingle_words, radius, scratch_dir)
        component_id = F.coalesce("component_id", "document.doc_id").alias(
            "component_id"
        )
        return materialize(
            members.select("document.doc_id", "fingerprint", component_id)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the first document of each near-duplicate group, once even if its row is duplicated."""
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        duplicate_keys = materialize(
            _assign_groups(docs, shingle_words, radius, scratch_dir)
            .filter(F.col("first").isNotNull())
            .groupBy(
                "document", (F.col("document") == F.col("first")).alias("is_first")
            )
            .count()
            .filter(~F.col("is_first") | (F.col("count") > 1))
            .drop("count")
        )
    retained = join_decisions(docs, duplicate_keys, "left_anti")
    if not duplicate_keys.filter("is_first").isEmpty():
        first_doc_copies = join_decisions(
            docs, duplicate_keys.filter("is_first"), "left_semi"
        )
        deduplicated = first_doc_copies.groupBy("document").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        retained = retained.unionByName(deduplicated)
    return retained.select("row.*")


@removes_its_stages
def link_fingerprints(
    distinct: DataFrame, radius: int = RADIUS, tile_size: int = 8192
) -> DataFrame:
    """Return spanning edges (``left``, ``right``) between near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within Hamming distance `radius`.
    `distinct` must be materialized and unique on ``fingerprint``. No task holds much more of a
    bucket than two tiles of `tile_size` fingerprints.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    own_tile = F.col("own")
    other_tile = F.col("other")
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile_pairs = (
        _assign_buckets(distinct, radius, tile_size)
        .withColumn("own", F.pmod(F.hash("fingerprint"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .filter((own_tile != other_tile) | (n_tiles == 1))
        .withColumns(
            {
                "low": F.least(own_tile, other_tile),
                "high": F.greatest(own_tile, other_tile),
            }
        )
        .repartition(*_BUCKET_COLUMNS, "low", "high")
        .groupBy(*_BUCKET_COLUMNS, "low", "high")
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            members.values.to_numpy().view(np.uint64)
            for batch in batches
            for members in batch[0]
        )
        for group in batch_by_size(
            arrays, lambda members: len(members) + LANES, _LANE_BATCH_SIZE
        ):
            left, right = find_spanning_edges(group, radius)
            yield pa.record_batch(
                {"left": left.view(np.int64), "right": right.view(np.int64)}
            )

    return tile_pairs.select("members").mapInArrow(
        find_edges, "left bigint, right bigint"
    )


def _assign_buckets(distinct: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Assign each fingerprint to its buckets, with ``n_tiles`` set for those above `tile_size`.

    Buckets of more than `_MAX_TILES` tiles are split repeatedly, until none is that large.
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in bucket_masks(distinct.count(), radius))
    )
    members = distinct.select("fingerprint", F.explode(masks).alias("mask"))
    assigned_dfs = []
    should_split = (F.col("n_tiles") > _MAX_TILES) & (64 - F.bit_count("mask") > radius)
    while True:
        keyed = members.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        large_buckets = materialize(
            keyed.groupBy(*_BUCKET_COLUMNS)
            .agg(F.ceil(F.count("*") / tile_size).cast("int").alias("n_tiles"))
            .filter("n_tiles > 1")
            .withColumn(
                "finer", F.when(should_split, _refine_mask(F.col("mask"), radius))
            )
        )
        with_sizes = lookup_join(
            keyed, large_buckets, _BUCKET_COLUMNS, identity=["fingerprint"]
        )
        assigned_dfs.append(with_sizes.filter(F.col("finer").isNull()))
        if large_buckets.dropna(subset="finer").isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        refined = with_sizes.select("fingerprint", F.explode("finer").alias("mask"))
        members = materialize(refined.distinct())


def _refine_mask(mask: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks, each extending `mask` with one block of its unset bits.

    Two fingerprints within the radius are equal in at least one of these blocks.
    """
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda position: F.call_function("shiftleft", F.lit(1).cast("long"), position),
    )
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block_idx: Column) -> Column:
        block_bits = F.filter(
            unset_bits, lambda _, idx: idx % (radius + 1) == block_idx
        )
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, scratch_dir: str
) -> DataFrame:
    """Assign each row its group's ``component_id`` and ``first`` document; null for singletons."""
    fingerprints = docs.select(
        document_key(), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, f"{scratch_dir}/prints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("document.doc_id").alias("component_id"),
        F.min("document").alias("first"),
        F.count("*").alias("n"),
    )
    distinct = materialize(distinct, f"{scratch_dir}/distinct")
    with stages():
        edges = link_fingerprints(distinct, radius)
        components = connected_components(
            edges, "left", "right", f"{scratch_dir}/components"
        )
    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint")),
        f"{scratch_dir}/grouped",
    )
    representatives = members.groupBy("component").agg(
        F.min("component_id").alias("component_id"), F.min("first").alias("first")
    )
    groups = lookup_join(
        members.select("fingerprint", "component"),
        representatives,
        ["component"],
        identity=["fingerprint"],
    )
    groups = materialize(groups.drop("component"), f"{scratch_dir}/groups")
    return lookup_join(fingerprints, groups, ["fingerprint"], identity=["document"])


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    More blocks mean more masks but smaller buckets. The block count affects cost, not the matches.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (64 * (n_blocks - radius) / n_blocks)
        return math.comb(n_blocks, radius) * (_COMPARISONS_PER_ROW + bucket_size / 2)

    n_blocks = min(range(radius + 1, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_blocks - radius)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    shingle_bytes = map(b" ".join, shingles)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
