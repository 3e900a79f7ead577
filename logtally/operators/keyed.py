"""Upsert tables, rules for merging updates into them, and retractions."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.sources.records import LOG_ORDER

# Changelog column holding a struct of the row's previous values, or null for a new key.
PREVIOUS = "previous"

# Merges a key's stored values with an update to produce its new values.
Combine = Callable[[Column, Column], Column]


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row per key by `order`. The input need not be deduplicated.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def keep_newest(stored: Column, update: Column) -> Column:
    """Return the row that is later in log order, regardless of arrival order."""
    stored_position, update_position = (
        F.struct(*(row[name].alias(name) for name in LOG_ORDER))
        for row in (stored, update)
    )
    return F.when(update_position > stored_position, update).otherwise(stored)


def combine_by_column(**rules: Combine) -> Combine:
    """Build a merge function that applies a separate rule to each named column."""

    def combine(stored: Column, update: Column) -> Column:
        return F.struct(
            *(
                rule(stored[name], update[name]).alias(name)
                for name, rule in rules.items()
            )
        )

    return combine


def combine_by_sum(*columns: str) -> Combine:
    """Build a merge function that adds an update's columns to the stored values."""
    return combine_by_column(**dict.fromkeys(columns, operator.add))


def with_retractions(changes_df: DataFrame) -> DataFrame:
    """Expand changes into previous values with ``sign`` -1 and new values with ``sign`` +1.

    Summing by any other key then moves each row from its old group to its new one.
    """
    value_columns = changes_df.schema[PREVIOUS].dataType.names
    retraction = F.struct(F.lit(-1).alias("sign"), F.col(PREVIOUS).alias("row"))
    addition = F.struct(F.lit(1).alias("sign"), F.struct(*value_columns).alias("row"))
    signed_df = changes_df.select(F.inline(F.array(retraction, addition)))
    return signed_df.filter(F.col("row").isNotNull()).select("sign", "row.*")


def compute_count_deltas(
    changes_df: DataFrame, group_column: str, count_column: str, named: DataFrame
) -> DataFrame:
    """Compute the net change in row count for each non-null value of `group_column`.

    Every group in `named` gets a row, even if its rows were added and removed again between two
    table versions. This keeps the set of groups independent of batch boundaries.
    """
    deltas_df = with_retractions(changes_df).select(group_column, "sign")
    deltas_df = deltas_df.unionByName(
        named.select(group_column, F.lit(0).alias("sign"))
    )
    return (
        deltas_df.dropna(subset=group_column)
        .groupBy(group_column)
        .agg(F.sum("sign").alias(count_column))
    )


def drop_noop_changes(changes_df: DataFrame) -> DataFrame:
    """Keep only the changes that insert a key or modify its values."""
    value_columns = changes_df.schema[PREVIOUS].dataType.names
    return changes_df.filter(~F.col(PREVIOUS).eqNullSafe(F.struct(*value_columns)))
