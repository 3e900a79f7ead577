"""Running aggregates per key, using window functions that spread hot keys across tasks.

The rows of a hot key are split into consecutive chunks, each with its own window partition. A
second window over the chunk totals provides each chunk's initial value. All other keys use a
single window partition, so they avoid the overhead of skew handling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.operators.hot_keys import CHUNK, IS_HOT, split_hot_keys
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS


@dataclass(frozen=True)
class Fold:
    """An associative aggregate of `value`; `combine` merges two partial results, ignoring nulls."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate from the start of the window up to each row."""
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column | str) -> Fold:
    """Return a fold for the sum up to and including the current row."""
    return Fold(value, F.sum, lambda left, right: F.coalesce(left + right, left, right))


def running_count() -> Fold:
    """Return a fold for the row count up to and including the current row."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> Fold:
    """Return a fold for the maximum up to and including the current row."""
    return Fold(value, F.max, F.greatest)


def running_min(value: Column | str) -> Fold:
    """Return a fold for the minimum up to and including the current row."""
    return Fold(value, F.min, F.least)


def max_before(value: Column | str) -> Fold:
    """Return a fold for the maximum over the preceding rows.

    For a struct whose leading fields are the ordering columns, this is equivalent to ``lag``.
    """
    return Fold(value, F.max, F.greatest, includes_own_row=False)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LOG_ORDER,
    *,
    identity: Sequence[str] = POSITION_COLUMNS,
    outline: DataFrame | None = None,
    start: DataFrame | None = None,
    **folds: Fold,
) -> DataFrame:
    """Add one running aggregate column per fold, partitioned by `keys` and sorted by `order`.

    Rows with a null key are dropped. `order` must be unique within a key. `identity` names the
    high-cardinality columns used for hash sampling, which reads from `outline` if given (see
    `split_hot_keys`). `start` provides initial values, such as a stream's saved state, with one
    row per key and one column per fold.
    """
    # Spark would otherwise infer this filter only for the chunk totals, and then recompute their
    # input instead of reusing its shuffle.
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    chunked_df = split_hot_keys(df, keys, order, identity, outline)
    if chunked_df is None:
        chunked_df = df
        partition_keys = list(keys)
        prefixes_df = start
    else:
        partition_keys = [*keys, CHUNK]
        prefixes_df = _compute_chunk_prefixes(chunked_df, keys, folds, start)

    window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_df = chunked_df.withColumns(
        {name: fold.over(window) for name, fold in folds.items()}
    )
    if prefixes_df is None:
        return running_df
    prefixes_df = prefixes_df.select(
        *partition_keys, F.struct(*folds).alias("_carried")
    )
    combined_columns = (
        fold.combine(F.col("_carried")[name], F.col(name)).alias(name)
        for name, fold in folds.items()
    )
    return running_df.join(prefixes_df, partition_keys, "left").select(
        *df.columns, *combined_columns
    )


def _compute_chunk_prefixes(
    chunked_df: DataFrame,
    keys: Sequence[str],
    folds: dict[str, Fold],
    start: DataFrame | None,
) -> DataFrame:
    """Compute prefix aggregates for each chunk that has preceding chunks or an initial state."""
    totals_df = (
        chunked_df.filter(IS_HOT)
        .groupBy(*keys, CHUNK)
        .agg(*(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()))
    )
    if start is not None:
        totals_df = totals_df.unionByName(
            start.select(*keys, F.lit(-1).alias(CHUNK), *folds)
        )
    chunk_window = Window.partitionBy(*keys).orderBy(CHUNK)
    next_chunk = F.coalesce(F.lead(CHUNK).over(chunk_window), F.col(CHUNK) + 1)
    prefix_columns = (
        fold.aggregate(name).over(chunk_window).alias(name)
        for name, fold in folds.items()
    )
    return totals_df.select(*keys, *prefix_columns, next_chunk.alias(CHUNK))
