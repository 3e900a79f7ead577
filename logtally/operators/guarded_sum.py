"""A running sum that rejects any amount that would make the balance negative.

Rejection depends on the current balance, so this is not an associative aggregate: each key's
amounts must be folded in order. Hot keys are split into chunks that are folded in parallel from
*estimated* opening balances. Each fold also computes the range of opening balances for which it
would reject the same amounts. If the cumulative net change of the preceding chunks falls in that
range, and those chunks are all valid too, the result matches a sequential fold. Chunks that fail
this check are refolded with better estimates.

Two passes suffice if the balance moves away from zero, or returns to zero often enough to become
independent of its opening value. When estimation fails, each pass still finalizes a growing but
bounded run of chunks, starting at the first one with a known opening balance. No array ever holds
more than one chunk.
"""

from collections.abc import Iterator, Sequence
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from logtally.operators.hot_keys import CHUNK, IS_HOT, split_hot_keys
from logtally.operators.sizing import chunk_rows, materialize
from logtally.sources.files import scratch_folder
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS

# Maximum length of a run of chunks folded by one task per pass, in multiples of `chunk_rows`.
_MAX_RUN_LENGTH = 64
_RESULT_COLUMNS = ("closing", "lowest", "n_refused", "refused_amount", "nearest_miss")


def guarded_sum(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    order_by: Sequence[str] = LOG_ORDER,
    *,
    identity: Sequence[str] = POSITION_COLUMNS,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_applied``, ``n_refused``, the final ``balance`` and ``refused_amount`` per key."""
    amounts = _collect_ordered(order_by, amount_col).alias("amounts")
    chunked = split_hot_keys(df, keys, order_by, identity, outline)
    if chunked is None:
        folded = _fold(df.groupBy(*keys).agg(amounts, _zero().alias("opening")))
    else:
        chunks = materialize(chunked.groupBy(*keys, CHUNK, IS_HOT).agg(amounts))
        cold_chunks = (
            chunks.where(~F.col(IS_HOT)).drop(IS_HOT).withColumn("opening", _zero())
        )
        folded = _fold(cold_chunks).unionByName(
            _fold_until_converged(chunks.where(IS_HOT).drop(IS_HOT), keys)
        )
    return folded.groupBy(*keys).agg(
        F.sum(F.col("n_amounts") - F.col("n_refused")).alias("n_applied"),
        F.sum("n_refused").alias("n_refused"),
        F.sum(F.col("closing") - F.col("opening")).alias("balance"),
        F.sum("refused_amount").alias("refused_amount"),
    )


def _fold(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's ``amounts`` with the result of folding them from its ``opening``.

    ``lowest`` is the minimum balance reached. ``nearest_miss`` is the negative balance closest to
    zero that a rejected amount would have produced.
    """

    def make_state(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(_RESULT_COLUMNS, values, strict=True)
            )
        )

    def apply_amount(acc: Column, amount: Column) -> Column:
        total = acc.closing + amount
        min_balance = F.least(acc.lowest, total)
        nearest_miss = F.greatest(acc.nearest_miss, total)
        applied = make_state(
            total, min_balance, acc.n_refused, acc.refused_amount, acc.nearest_miss
        )
        rejected = make_state(
            acc.closing,
            acc.lowest,
            acc.n_refused + 1,
            acc.refused_amount + amount,
            nearest_miss,
        )
        return F.when(total >= 0, applied).otherwise(rejected)

    opening = F.col("opening")
    initial_state = make_state(
        opening, opening, _zero(), _zero(), F.lit(None).cast("bigint")
    )
    result = F.inline(F.array(F.aggregate("amounts", initial_state, apply_amount)))
    return chunks.select("*", F.size("amounts").alias("n_amounts"), result).drop(
        "amounts"
    )


def _is_valid_for_opening(opening: Column) -> Column:
    """Check whether a fold would reject exactly the same amounts if it started from `opening`."""
    decrease = F.col("opening") - opening
    nearest_miss = F.col("nearest_miss")
    return (decrease <= F.col("lowest")) & (
        nearest_miss.isNull() | (decrease > nearest_miss)
    )


def _fold_until_converged(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Refold hot-key chunks until each is valid for the net change of the preceding chunks."""
    spark = chunks.sparkSession
    n_partitions = spark.sparkContext.defaultParallelism
    with scratch_folder(spark, "guarded-sum") as scratch:
        folded = _fold(chunks.withColumn("opening", _zero()))
        for iteration in count():
            run_length = chunk_rows(spark) * min(4**iteration, _MAX_RUN_LENGTH)
            planned = materialize(
                _plan_refolds(folded, keys, run_length), f"{scratch}/{iteration}"
            )
            valid_df = planned.where(F.col("run").isNull()).select(*folded.columns)
            refold_df = planned.dropna(subset="run").select(
                *keys, CHUNK, "run", "guess"
            )
            if refold_df.isEmpty():
                return materialize(valid_df)
            # Repartition explicitly: amounts compress so well that Spark would use too few tasks.
            runs = chunks.join(refold_df, [*keys, CHUNK]).repartition(
                n_partitions, *keys, "run"
            )
            folded = valid_df.unionByName(_fold_runs(runs, keys))


def _fold_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold each run of chunks from its first ``guess``; a streaming equivalent of `_fold`.

    The UDF is a nested function so that executors do not need this package installed.
    """
    columns = ["opening", "n_amounts", *_RESULT_COLUMNS]
    sorted_runs = runs.sortWithinPartitions(*keys, "run", CHUNK).select(
        F.struct(*keys, F.col("run").alias(CHUNK)).alias("run"), "guess", "amounts"
    )
    schema = sorted_runs.select(
        "run", *(F.lit(None).cast("bigint").alias(c) for c in columns)
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in zip(*batch.columns))
        for run, run_chunks in groupby(chunks, key=lambda chunk: chunk[0].as_py()):
            opening = None
            nearest_miss = None
            n_amounts = 0
            n_rejected = 0
            rejected_amount = 0
            for _, estimate, amounts in run_chunks:
                if opening is None:
                    opening = closing = min_balance = estimate.as_py()
                n_amounts += len(amounts)
                for amount in amounts.values.to_numpy().tolist():
                    if (total := closing + amount) >= 0:
                        closing = total
                        min_balance = min(min_balance, total)
                    else:
                        n_rejected = n_rejected + 1
                        rejected_amount = rejected_amount + amount
                        nearest_miss = (
                            total if nearest_miss is None else max(nearest_miss, total)
                        )
            values = (
                opening,
                n_amounts,
                closing,
                min_balance,
                n_rejected,
                rejected_amount,
                nearest_miss,
            )
            row = dict(zip(columns, values), run=run)
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return sorted_runs.mapInArrow(fold_partition, schema).select("run.*", *columns)


def _plan_refolds(folded: DataFrame, keys: Sequence[str], run_length: int) -> DataFrame:
    """Add each chunk's revised opening balance (``guess``) and the ``run`` to refold it in, if any.

    An invalid chunk that rejected an amount was near zero, so its closing balance is unlikely to
    change. Any other chunk is likely to keep its net change instead.
    """
    running_window = Window.partitionBy(*keys).orderBy(CHUNK)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    opening, net_before, first_invalid = map(
        F.col, ("opening", "net_before", "first_wrong")
    )
    is_invalid = ~_is_valid_for_opening(net_before)

    opening_error = F.when(is_invalid & (F.col("n_refused") > 0), opening - net_before)
    correction = F.coalesce(
        F.last(opening_error, ignorenulls=True).over(preceding_window), _zero()
    )
    n_pending = F.sum(F.when(first_invalid.isNotNull(), F.col("n_amounts"))).over(
        running_window
    )
    run = F.when(n_pending <= run_length, first_invalid).when(
        ~_is_valid_for_opening(F.col("guess")), F.col(CHUNK)
    )
    net_change = F.sum(F.col("closing") - opening).over(preceding_window)
    return (
        folded.withColumn("net_before", F.coalesce(net_change, _zero()))
        .withColumn(
            "first_wrong", F.min(F.when(is_invalid, F.col(CHUNK))).over(running_window)
        )
        .withColumn("guess", F.greatest(net_before + correction, _zero()))
        .withColumn("run", run)
    )


def _collect_ordered(order_by: Sequence[str], value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_by, value_col)))[value_col]


def _zero() -> Column:
    return F.lit(0).cast("bigint")
