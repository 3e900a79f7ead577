"""Data quality checks for transactions that make a balance incorrect or suspicious."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain.balances import in_64_bits, wide_amount
from logtally.domain.transactions import is_ok, parse_transactions
from logtally.functions.instants import SECONDS_PER_HOUR, utc_date
from logtally.operators.lookup import lookup_join
from logtally.operators.ranking import exact_quantiles
from logtally.operators.scan import running_max, running_min, running_sum, scan
from logtally.operators.sizing import materialize, materialize_if_expensive
from logtally.sources.records import (
    POSITION_COLUMNS,
    has_key_and_value,
    log_order_struct,
)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def find_overflows(
    transactions: DataFrame, *, outline: DataFrame | None = None
) -> DataFrame:
    """Find customers whose running sum overflows 32 bits, with the first position and a count.

    ``wrapped_balance`` is the balance after 32-bit wraparound. ``balance`` is the exact value, or
    null if it overflows 64 bits.
    """
    running_sums = scan(
        transactions, ["customer"], outline=outline, running=running_sum(wide_amount())
    )
    is_overflow = ~F.col("running").between(_INT_MIN, _INT_MAX)
    customer_stats = running_sums.groupBy("customer").agg(
        F.min(F.when(is_overflow, log_order_struct())).alias("first"),
        F.count_if(is_overflow).alias("n_wrong"),
        F.sum(wide_amount()).alias("balance"),
    )
    wrapped = F.pmod(F.col("balance") - _INT_MIN, 2**32).cast("bigint") + _INT_MIN
    affected = customer_stats.filter(F.col("n_wrong") > 0).select(
        "customer",
        "first.partition_no",
        "first.log_offset",
        "n_wrong",
        "balance",
        wrapped.alias("wrapped_balance"),
    )
    return in_64_bits(affected)


def count_late_transactions(
    transactions: DataFrame, *, outline: DataFrame | None = None
) -> DataFrame:
    """Count each customer's transactions that arrived out of event-time order."""
    with_max_time = scan(
        transactions, ["customer"], outline=outline, latest=running_max("txn_time")
    )
    delay_ms = F.unix_millis("latest") - F.unix_millis("txn_time")
    return with_max_time.groupBy("customer").agg(
        F.count("*").alias("n_txns"),
        F.count_if(delay_ms > 0).alias("n_late"),
        F.count_if(delay_ms > SECONDS_PER_HOUR * 1000).alias("n_over_hour"),
        F.max(F.when(delay_ms > 0, delay_ms)).alias("max_delay_ms"),
    )


def find_resent_transactions(log: DataFrame) -> DataFrame:
    """Find duplicate transactions by key and value, with the position of the first occurrence.

    Duplicates are detected on the raw text, so only they need to be parsed.
    """
    content_cols = ["msg_key", "msg_value"]
    records = (
        log.filter(has_key_and_value())
        .select(*content_cols, *POSITION_COLUMNS)
        .distinct()
    )
    with_first = scan(records, content_cols, first=running_min(log_order_struct()))
    duplicates = parse_transactions(
        with_first.filter(log_order_struct() != F.col("first"))
    ).filter(is_ok())
    return duplicates.select(
        *POSITION_COLUMNS,
        "customer",
        "amount",
        F.col("first.partition_no").alias("first_partition_no"),
        F.col("first.log_offset").alias("first_offset"),
    )


def find_amount_outliers(
    transactions: DataFrame, factor: int = 10, min_txns: int = 10
) -> DataFrame:
    """Find amounts more than `factor` median absolute deviations (MAD) from the customer's median.

    Medians are exact and use the lower middle value for an even count. The MAD is treated as at
    least 1, and customers with fewer than `min_txns` transactions are excluded.
    """
    transactions = materialize(
        transactions.select(*POSITION_COLUMNS, "customer", "amount")
    )
    medians = exact_quantiles(transactions, ["customer"], "amount", median_amount=0.5)
    medians = materialize_if_expensive(
        medians.filter(F.col("n_values") >= min_txns).drop("n_values")
    )

    # The difference between two 64-bit amounts can overflow 64 bits.
    abs_deviation = F.abs(F.col("amount").cast("decimal(19)") - F.col("median_amount"))
    eligible = lookup_join(transactions, medians, ["customer"], "inner")
    eligible = materialize_if_expensive(eligible).withColumn("distance", abs_deviation)
    deviations = exact_quantiles(
        eligible, ["customer"], "distance", median_deviation=0.5
    )

    candidates = eligible.filter(F.col("distance") > factor)
    return (
        lookup_join(
            candidates, materialize_if_expensive(deviations), ["customer"], "inner"
        )
        .filter(F.col("distance") > F.col("median_deviation") * factor)
        .withColumn("median_deviation", F.col("median_deviation").cast("bigint"))
        .select(
            *POSITION_COLUMNS, "customer", "amount", "median_amount", "median_deviation"
        )
    )


def daily_amount_quantiles(
    transactions: DataFrame, **probabilities: float
) -> DataFrame:
    """Compute ``n_txns`` and the named amount quantiles per UTC date of ``txn_time``.

    Amounts have low cardinality, so counting them is as cheap as a sketch. It is also exact,
    whereas Spark's sketch would convert 64-bit amounts to doubles.
    """
    daily_amounts = transactions.select(
        utc_date(F.col("txn_time")).alias("txn_date"), "amount"
    )
    quantiles = exact_quantiles(daily_amounts, ["txn_date"], "amount", **probabilities)
    return quantiles.withColumnRenamed("n_values", "n_txns")
