"""Top-k reports and exact quantiles per group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.scan import running_max, running_sum, scan
from logtally.operators.sizing import materialize_if_expensive


def top_per_group(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in ``place``.

    For `k` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its local
    top `k` rows per group before the shuffle, so no task receives all rows of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Compute the row count (``n_values``) and exact quantiles of `value` for each key.

    Each quantile is the smallest value with at least the given fraction of rows at or below it.
    Equal values are counted before the shuffle and the counts are accumulated with `scan`, so a
    key's values never need to be collected in one task. Keys and values must not be null.
    """
    # The row with a null value holds the key's total. It sorts first, so the scan can propagate it.
    counts_df = df.groupingSets([[*keys, value], list(keys)], *keys, value).agg(
        F.count("*").alias("_count")
    )
    ranked_df = scan(
        materialize_if_expensive(counts_df),
        keys,
        [value],
        identity=[*keys, value],
        n_values=running_max("_count"),
        _rank=running_sum(F.when(F.col(value).isNotNull(), F.col("_count"))),
    )

    def quantile(probability: float) -> Column:
        ratio = Fraction(str(probability))
        is_rank_reached = (
            F.col("_rank") * ratio.denominator >= F.col("n_values") * ratio.numerator
        )
        return F.min(F.when(is_rank_reached, F.col(value)))

    return ranked_df.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
