"""Joins against keyed tables, and point lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.hot_keys import JoinType, has_duplicate_skew, salted_join
from logtally.operators.sizing import broadcast_bytes, fits_broadcast, is_cheap_to_read
from logtally.sources.records import POSITION_COLUMNS, create_small_df

# Approximate size of one hash in a broadcast table.
_HASH_BYTES = 32


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    identity: Sequence[str] = POSITION_COLUMNS,
    drop_copies: bool = False,
) -> DataFrame:
    """Join potentially skewed facts to a lookup table with one or a few rows per key.

    If its measured size is small enough, the lookup table is broadcast to avoid shuffling the facts.
    Otherwise both sides are shuffled: facts with a hot key are salted by their `identity` across
    as many tasks as needed, and only the lookup rows of those keys are replicated.

    `drop_copies` deduplicates the facts, shuffling them once with either strategy. An extra shuffle
    is used only if one fact is heavily duplicated, so its duplicates do not overload a single task.
    """
    if fits_broadcast(lookup_df):
        return (facts_df.distinct() if drop_copies else facts_df).join(
            F.broadcast(lookup_df), [*keys], how
        )
    if drop_copies and has_duplicate_skew(facts_df, identity):
        facts_df, drop_copies = facts_df.distinct(), False
    return salted_join(
        facts_df, lookup_df, keys, how, identity, drop_copies=drop_copies
    )


def prefilter_by_keys(
    lookup_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop lookup rows whose key is not in `keys_df` during the scan, when cost-effective.

    Unmatched rows may remain, so an exact join must follow. This keeps a small batch from
    shuffling a large table: only the batch's key hashes are broadcast, after a size check.
    """
    if is_cheap_to_read(lookup_df):
        return lookup_df
    hashes_df = keys_df.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    if hashes_df.count() * _HASH_BYTES > broadcast_bytes(lookup_df.sparkSession):
        return lookup_df
    return lookup_df.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def point_lookup(
    lookup_df: DataFrame, key_column: str, lookup_keys: Sequence[str] | DataFrame
) -> DataFrame:
    """Return one row per requested ``lookup_key``, with nulls for keys missing from the table.

    A list of keys is pushed down to the scan to skip files and row groups without a match. For a
    DataFrame, the keys are the distinct non-null values of its first column.
    """
    if isinstance(lookup_keys, DataFrame):
        keys_df = (
            lookup_keys.select(lookup_keys[0].cast("string").alias("lookup_key"))
            .dropna()
            .distinct()
        )
    else:
        rows = [{"lookup_key": key} for key in lookup_keys]
        keys_df = create_small_df(lookup_df.sparkSession, rows, "lookup_key string")
        lookup_df = lookup_df.filter(F.col(key_column).isin(list(lookup_keys)))
    return keys_df.join(
        lookup_df.withColumnRenamed(key_column, "lookup_key"), "lookup_key", "left"
    )
