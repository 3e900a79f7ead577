"""Sketches whose size is bounded regardless of the number of distinct values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KiB per sketch and a standard error below 1%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch; ``hll_union_agg`` merges sketches."""
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(value), _REGISTER_BITS)


def shrink_counters(
    counters_df: DataFrame, count_column: str, capacity: int
) -> DataFrame:
    """Keep at most `capacity` counters, subtracting the next largest count from each.

    This is the merge step of a Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
    2012). After any number of merges, each counter underestimates the true count by at most
    ``total / (capacity + 1)`` and never overestimates it.
    """
    top_counters_df = counters_df.orderBy(F.desc(count_column)).limit(capacity + 1)
    decrement = top_counters_df.agg(
        F.when(F.count("*") > capacity, F.min(count_column)).otherwise(0)
    ).scalar()
    return top_counters_df.withColumn(
        count_column, F.col(count_column) - decrement
    ).filter(F.col(count_column) > 0)
