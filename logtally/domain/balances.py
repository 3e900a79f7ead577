"""Customer balances: transaction count, total amount and latest transaction time.

The initial state is count 0, balance 0 and the Unix epoch. The aggregates (count, sum and max)
are order-independent, so late-arriving transactions need no special handling.

Sums use wide decimals, so intermediate totals can safely exceed 64 bits regardless of the order
of the amounts. Only report outputs are cast to bigint, by `in_64_bits`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.instants import epoch, format_instant, parse_instant, utc_date
from logtally.operators.guarded_sum import guarded_sum
from logtally.operators.keyed import combine_by_column
from logtally.operators.scan import running_count, running_max, running_sum, scan
from logtally.sources.records import POSITION_COLUMNS

STATE_COLUMNS = ("n_txns", "balance", "last_time")
WIDE_DECIMAL = "decimal(38,0)"

add_balances = combine_by_column(
    n_txns=operator.add, balance=operator.add, last_time=F.greatest
)


def wide_amount() -> Column:
    """Cast ``amount`` to a wide decimal so that sums cannot overflow."""
    return F.col("amount").cast(WIDE_DECIMAL)


def in_64_bits(rows: DataFrame, column: str = "balance") -> DataFrame:
    """Cast `column` to bigint for reporting. Overflow yields null without affecting other rows."""
    return rows.withColumn(column, F.col(column).try_cast("bigint"))


def balances(transactions: DataFrame) -> DataFrame:
    """Aggregate batch or streaming transactions into `STATE_COLUMNS` per customer."""
    return transactions.groupBy("customer").agg(
        F.count("*").alias("n_txns"),
        F.sum(wide_amount()).alias("balance"),
        F.greatest(F.max("txn_time"), epoch()).alias("last_time"),
    )


def running_balances(
    transactions: DataFrame,
    initial_balances: DataFrame | None = None,
    *,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's running `STATE_COLUMNS` to each row, starting from `initial_balances`."""
    return scan(
        transactions,
        ["customer"],
        outline=outline,
        start=initial_balances,
        n_txns=running_count(),
        balance=running_sum(wide_amount()),
        last_time=running_max(F.greatest("txn_time", epoch())),
    )


def alerts(balance_history: DataFrame) -> DataFrame:
    """Return an ``overdrawn`` or ``recovered`` alert wherever `running_balances` crosses zero."""
    is_negative = F.col("balance") < 0
    was_negative = F.col("balance") < F.col("amount")
    alert = F.when(is_negative, "overdrawn").otherwise("recovered").alias("alert")
    return balance_history.filter(is_negative != was_negative).select(
        *POSITION_COLUMNS, "customer", alert, "balance"
    )


def state_to_json() -> Column:
    """Serialize `STATE_COLUMNS` for publishing as ``{"count":C,"balance":B,"time":"T"}``."""
    time = format_instant(F.col("last_time")).alias("time")
    return F.to_json(F.struct(F.col("n_txns").alias("count"), "balance", time))


def state_from_json(json_col: Column) -> list[Column]:
    """Parse a published JSON state into `STATE_COLUMNS`."""
    state = F.from_json(
        json_col,
        f"count bigint, balance {WIDE_DECIMAL}, time string",
        {"mode": "FAILFAST"},
    )
    return [
        state["count"].alias("n_txns"),
        state["balance"].alias("balance"),
        parse_instant(state["time"]).alias("last_time"),
    ]


def balances_without_overdraft(
    transactions: DataFrame, *, outline: DataFrame | None = None
) -> DataFrame:
    """Compute final balances, rejecting any withdrawal that exceeds the running balance."""
    return guarded_sum(transactions, ["customer"], "amount", outline=outline)


def daily_statements(transactions: DataFrame) -> DataFrame:
    """Compute opening balance, credits, debits and closing balance per customer and day.

    Days are UTC dates of ``txn_time``. A value that overflows bigint becomes null; the rest of
    that row and all later rows remain exact.
    """
    amount = wide_amount()
    daily = transactions.groupBy(
        "customer", utc_date(F.col("txn_time")).alias("txn_date")
    ).agg(
        F.count("*").alias("n_txns"),
        F.sum(F.greatest(amount, F.lit(0))).alias("credits"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("debits"),
    )
    # Window partitions stay small: even a high-volume customer has only one row per date.
    net = F.col("credits") - F.col("debits")
    closing = F.sum(net).over(Window.partitionBy("customer").orderBy("txn_date"))
    metrics = {
        "opening_balance": closing - net,
        "credits": F.col("credits"),
        "debits": F.col("debits"),
        "closing_balance": closing,
    }
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return reduce(
        in_64_bits,
        metrics,
        daily.select("customer", "txn_date", "n_txns", *metric_cols),
    )


def forecast(
    transactions: DataFrame, days_ahead: int = 7, min_days: int = 3
) -> DataFrame:
    """Forecast each customer's balance by least-squares linear regression on closing balances.

    There is one data point per UTC day of ``msg_ts`` with a transaction. Sums use exact decimals,
    so a small trend is not lost to rounding when the balance is in the billions.
    """
    daily = transactions.groupBy(
        "customer", utc_date(F.col("msg_ts")).alias("day")
    ).agg(F.sum(wide_amount()).alias("net"))
    customer_window = Window.partitionBy("customer")
    forecast_date = F.date_add(F.max("day").over(customer_window), days_ahead)
    # Measure days relative to the forecast date, so the intercept is the forecast.
    points = daily.select(
        "customer",
        forecast_date.alias("forecast_date"),
        F.datediff("day", forecast_date).cast("decimal(8)").alias("x"),
        F.sum("net").over(customer_window.orderBy("day")).alias("y"),
    )
    x, y, n = F.col("x"), F.col("y"), F.count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)

    def solve_coefficient(numerator: Column) -> Column:
        return F.try_divide(
            numerator.cast("double"), (n * sum_xx - sum_x * sum_x).cast("double")
        )

    fitted = points.groupBy("customer").agg(
        n.alias("n_days"),
        solve_coefficient(n * sum_xy - sum_x * sum_y).alias("slope"),
        F.max("forecast_date").alias("forecast_date"),
        solve_coefficient(sum_y * sum_xx - sum_x * sum_xy).alias("forecast_balance"),
    )
    return fitted.filter(F.col("n_days") >= min_days)
