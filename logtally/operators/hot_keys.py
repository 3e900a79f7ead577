"""Detect hot keys (keys with too many rows for one task) and split them across tasks.

Hot keys are detected by sampling a few rows per chunk, based on a hash of the identity columns.
Spark pushes the sampling filter down to the scan, so unsampled rows are not parsed or shuffled.
Every input is sampled regardless of file size, and the chunk size is the same at any scale.
The sample only affects partitioning: every row is processed, and results do not depend on
which rows were sampled.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.sizing import chunk_rows, materialize
from logtally.sources.records import LOG_ORDER

JoinType = Literal["inner", "left"]

SAMPLES_PER_CHUNK = 8
# A key's chunk boundaries are computed in sections of about this many chunks, one task per section.
CHUNKS_PER_SECTION = 1024
# Maximum number of chunk boundaries or salted keys to broadcast.
MAX_BROADCAST_ENTRIES = 500_000

CHUNK = "_chunk"
IS_HOT = "_is_hot"

_KEY_HASH = "_key_hash"
_N_SALTS = "_n_salts"
_SECTION = "_section"


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    identity: Sequence[str],
    outline: DataFrame | None = None,
) -> DataFrame | None:
    """Split hot keys into consecutive chunks by `order`, adding `CHUNK` and `IS_HOT` columns.

    Chunk boundaries are per-key quantiles, so bursts, gaps and ties in the ordering do not
    inflate a chunk. All other keys get chunk 0. Returns None if there are no hot keys.

    If given, `outline` is sampled instead of `rows`. It holds the key, order and identity columns
    of roughly the same rows, but is cheaper to read.
    """
    sort_key = F.struct(*order)
    boundaries = F.col("_cuts")
    with _cached_sample(
        rows if outline is None else outline, keys, identity, *order
    ) as sample_df:
        is_section_start = F.pmod("_draw", SAMPLES_PER_CHUNK * CHUNKS_PER_SECTION) == 0
        section_starts = F.sort_array(
            F.collect_list(F.when(is_section_start, sort_key))
        ).alias("_cuts")
        hot_keys_df = sample_df.groupBy(_KEY_HASH).agg(
            F.count("*").alias("_n"), section_starts
        )
        hot_keys_df = hot_keys_df.filter(F.col("_n") >= SAMPLES_PER_CHUNK)
        stats_df = hot_keys_df.agg(F.sum("_n"), F.max("_n"), F.max(F.size(boundaries)))
        n_samples, max_samples, max_section_starts = stats_df.first()
        if not n_samples:
            return None
        # One entry per section, which covers about 200 million rows by default.
        sections_df = (
            _to_local_relation(hot_keys_df.filter(F.size(boundaries) > 0).drop("_n"))
            if max_section_starts
            else None
        )

        def with_sections(hashed_df: DataFrame) -> DataFrame:
            if sections_df is None:
                return hashed_df.withColumns({_SECTION: F.lit(0), IS_HOT: F.lit(False)})
            joined_df = hashed_df.join(F.broadcast(sections_df), _KEY_HASH, "left")
            joined_df = _with_boundary_index(
                sort_key, joined_df, max_section_starts, _SECTION
            )
            return joined_df.withColumn(IS_HOT, boundaries.isNotNull()).drop("_cuts")

        sorted_samples = F.sort_array(F.collect_list(sort_key))
        chunk_boundaries = F.filter(
            sorted_samples, lambda _, i: (i + 1) % SAMPLES_PER_CHUNK == 0
        )
        boundaries_df = (
            with_sections(sample_df)
            .groupBy(_KEY_HASH, _SECTION)
            .agg(chunk_boundaries.alias("_cuts"))
        )
        can_broadcast = n_samples // SAMPLES_PER_CHUNK <= MAX_BROADCAST_ENTRIES
        boundaries_df = (_to_local_relation if can_broadcast else materialize)(
            boundaries_df.filter(F.size(boundaries) > 0)
        )

    has_ties = F.size(F.array_distinct(boundaries[order[0]])) < F.size(boundaries)
    # Searching one column is much cheaper than searching a struct. It suffices unless its ties
    # span a whole chunk, and an offset is shared by at most one record per log partition.
    search_key = sort_key
    if tuple(order[:2]) == LOG_ORDER or boundaries_df.filter(has_ties).isEmpty():
        search_key, boundaries_df = F.col(order[0]), boundaries_df.withColumn(
            "_cuts", boundaries[order[0]]
        )

    sectioned_df = with_sections(_with_key_hash(rows, keys))
    if can_broadcast:
        with_boundaries_df = sectioned_df.join(
            F.broadcast(boundaries_df), [_KEY_HASH, _SECTION], "left"
        )
    else:
        join_inputs = (
            df.withColumnRenamed(_KEY_HASH, "_key")
            for df in (sectioned_df, boundaries_df)
        )
        with_boundaries_df = salted_join(
            *join_inputs, ["_key", _SECTION], "left", identity
        )
    return _with_boundary_index(
        search_key, with_boundaries_df, max_samples // SAMPLES_PER_CHUNK, CHUNK
    ).select(
        *rows.columns,
        (F.shiftleft(F.col(_SECTION).cast("long"), 32) + F.col(CHUNK)).alias(CHUNK),
        (F.col(IS_HOT) | boundaries.isNotNull()).alias(IS_HOT),
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    identity: Sequence[str],
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its facts over as many tasks as needed.

    Only the lookup rows of hot keys are replicated. With `drop_copies`, facts are deduplicated
    in the same shuffle, which already co-locates duplicates.
    """
    join_keys = list(keys)
    salts_df = _plan_salts(facts_df, keys, identity)
    if salts_df is not None:

        def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
            joined_df = _with_key_hash(rows, keys).join(
                F.broadcast(salts_df), _KEY_HASH, "left"
            )
            return joined_df.select(*rows.columns, salt.alias("_salt"))

        n_salts = F.coalesce(_N_SALTS, F.lit(1))
        facts_df = with_salt(facts_df, F.pmod(F.hash(*identity), n_salts))
        lookup_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        join_keys.append("_salt")
    if drop_copies:
        facts_df = facts_df.repartition(*join_keys).distinct()
    return facts_df.join(lookup_df, join_keys, how).drop("_salt")


def has_duplicate_skew(rows: DataFrame, identity: Sequence[str]) -> bool:
    """Estimate whether duplicates of one row fill a chunk, which hash sampling cannot detect."""
    fraction = min(SAMPLES_PER_CHUNK / chunk_rows(rows.sparkSession), 1.0)
    counts_df = (
        rows.select(*identity).sample(fraction, seed=0).groupBy(*identity).count()
    )
    return not counts_df.filter(F.col("count") >= SAMPLES_PER_CHUNK // 2).isEmpty()


def _plan_salts(
    rows: DataFrame, keys: Sequence[str], identity: Sequence[str]
) -> DataFrame | None:
    """Return the number of salts for each hot key, or None if there are no hot keys."""
    with _cached_sample(rows, keys, identity) as sample_df:
        # A join streams its facts, so less skewed keys can stay unsalted if too many keys are hot.
        hot_threshold = max(
            SAMPLES_PER_CHUNK, sample_df.count() // MAX_BROADCAST_ENTRIES
        )
        n_salts = F.ceil(F.col("count") / SAMPLES_PER_CHUNK).cast("int").alias(_N_SALTS)
        hot_keys_df = (
            sample_df.groupBy(_KEY_HASH).count().filter(F.col("count") > hot_threshold)
        )
        salts_df = _to_local_relation(hot_keys_df.select(_KEY_HASH, n_salts))
    return None if salts_df.isEmpty() else salts_df


def _with_boundary_index(
    sort_key: Column, rows: DataFrame, max_boundaries: int, name: str
) -> DataFrame:
    """Add an index column by binary search in ``_cuts``, unrolled to stay in generated code."""
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        next_index = F.col(name) + (1 << bit)
        should_advance = F.get("_cuts", next_index - 1) <= sort_key
        rows = rows.withColumn(
            name, F.when(should_advance, next_index).otherwise(F.col(name))
        )
    return rows


@contextmanager
def _cached_sample(
    rows: DataFrame, keys: Sequence[str], identity: Sequence[str], *columns: str
) -> Iterator[DataFrame]:
    row_hash = F.xxhash64(*identity)
    rows_per_chunk = max(chunk_rows(rows.sparkSession), SAMPLES_PER_CHUNK)
    hash_threshold = -(2**63) + (2**64 - 1) * SAMPLES_PER_CHUNK // rows_per_chunk
    hashed_df = _with_key_hash(rows.filter(row_hash <= hash_threshold), keys)
    sample_df = hashed_df.select(row_hash.alias("_draw"), _KEY_HASH, *columns).persist()
    try:
        yield sample_df
    finally:
        sample_df.unpersist()


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(_KEY_HASH, F.xxhash64(*keys))


def _to_local_relation(plan: DataFrame) -> DataFrame:
    """Evaluate a DataFrame of bounded size once and keep it as a local relation in the JVM."""
    spark, jdf = plan.sparkSession, plan._jdf
    local_jdf = spark._jsparkSession.createDataFrame(jdf.collectAsList(), jdf.schema())
    return DataFrame(local_jdf, spark)
