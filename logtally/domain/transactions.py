"""Parsing, repair and generation of JSON bank transactions.

A transaction is a record keyed by customer whose value is one JSON object with the top-level
fields ``amount`` and ``time``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.instants import (
    LOCAL_DATETIME_PATTERN,
    format_instant,
    parse_instant,
    parse_instant_leniently,
    to_instant,
)
from logtally.functions.json_values import (
    is_parsed,
    parse_object,
    quote_numbers,
    whole_part,
)
from logtally.functions.text import first_token
from logtally.sources.records import POSITION_COLUMNS, has_key_and_value

OK = "ok"
SKIPPED = "skipped"
MALFORMED_STATUSES = ("bad_json", "no_amount", "bad_time")

# The transaction format that producers write. Any match is valid JSON by construction.
_PRODUCER_JSON_PATTERN = (
    r'\A\{"name":"[^"\\\x00-\x1f]*+","amount":-?+(?:0|[1-9]\d{0,17}+),"time":"'
    + LOCAL_DATETIME_PATTERN
    + r'Z"\}\z'
)


def parse_transactions(records: DataFrame, *, repair_times: bool = False) -> DataFrame:
    """Add ``customer``, ``status``, ``amount`` and ``txn_time`` to a log or a stream.

    The status is the first that applies: ``skipped`` (null key or value), ``bad_json``,
    ``no_amount``, ``bad_time``, ``ok``. Amount and time are null unless it is ``ok``. Numeric
    amounts, including numeric strings, are truncated toward zero; ``true`` is 1 and anything else
    is 0. With `repair_times`, a timestamp may have an offset or no zone instead of the trailing Z.
    """
    parse_time = parse_instant_leniently if repair_times else parse_instant
    value, fast_path, fields, time = map(
        F.col, ("msg_value", "_plain", "_fields", "_time")
    )
    status = (
        F.when(~has_key_and_value(), SKIPPED)
        .when(fast_path.isNull() & ~is_parsed(fields), "bad_json")
        .when(fast_path.isNull() & fields["amount"].isNull(), "no_amount")
        .when(time.isNull(), "bad_time")
        .otherwise(OK)
    )
    amount = F.coalesce(fast_path["amount"], whole_part(fields["amount"]), F.lit(0))
    result = F.struct(
        "status",
        F.when(is_ok(), amount).alias("amount"),
        F.when(is_ok(), time).alias("txn_time"),
    )
    # Each step is a separate column so that it is evaluated once. The single-row generator blocks
    # predicate pushdown on the status, which would copy the parsing expressions into every filter.
    return (
        records.withColumn("_plain", _parse_producer_json(value))
        .withColumn(
            "_quoted", F.when(fast_path.isNull(), quote_numbers(value, "amount"))
        )
        .withColumn(
            "_fields", parse_object(F.col("_quoted"), "amount string, time string")
        )
        .withColumn("_time", F.coalesce(fast_path["time"], parse_time(fields["time"])))
        .withColumn("status", status)
        .select(
            *records.columns,
            F.col("msg_key").alias("customer"),
            F.inline(F.array(result))
        )
    )


def is_ok() -> Column:
    """Check whether a parsed record is a valid transaction."""
    return F.col("status") == OK


def get_unique_transactions(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return a log's valid, deduplicated transactions with position, ``customer`` and `columns`.

    Records are parsed first so that deduplication shuffles only a few typed columns.
    """
    parsed = parse_transactions(log).filter(is_ok())
    return parsed.select(*POSITION_COLUMNS, "customer", *columns).distinct()


def select_customer_positions(log: DataFrame) -> DataFrame:
    """Select each record's position and ``customer`` to detect hot keys without reading payloads."""
    return (
        log.select(*POSITION_COLUMNS, F.col("msg_key").alias("customer"))
        .dropna()
        .distinct()
    )


def get_malformed_records(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the records that failed parsing, with their raw key and value and a ``reason``."""
    return parsed.filter(F.col("status").isin(*MALFORMED_STATUSES)).select(
        *POSITION_COLUMNS,
        "msg_key",
        "msg_value",
        F.col("status").alias("reason"),
        *columns
    )


def filter_possibly_malformed(records: DataFrame) -> DataFrame:
    """Keep the records that the fast-path parser cannot confirm as valid."""
    return records.filter(_parse_producer_json(F.col("msg_value"))["time"].isNull())


def generate_transactions(
    df: DataFrame, customers: Sequence[str], seed: int
) -> DataFrame:
    """Generate one transaction record for each ``seq_no`` and ``msg_ts`` of a table or stream.

    Customers are assigned round-robin and amounts are uniform from 0 to 99. Amounts are a hash of
    the seed and sequence number, so they are deterministic regardless of partitioning or retries.
    """
    if not customers:
        raise ValueError("at least one customer is needed")
    seq_no, time = F.col("seq_no"), F.col("msg_ts")
    name = F.get(F.lit(list(customers)), F.pmod(seq_no, len(customers)).cast("int"))
    amount = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), seq_no), 100)
    value = F.struct(
        name.alias("name"), amount.alias("amount"), format_instant(time).alias("time")
    )
    return df.select(
        name.alias("msg_key"), F.to_json(value).alias("msg_value"), time, seq_no
    )


def _parse_producer_json(value: Column) -> Column:
    """Extract ``amount`` and ``time`` without a JSON parser; null unless in the producer format."""
    amount = first_token(F.substring_index(value, '"amount":', -1), ",").cast("bigint")
    time = to_instant(first_token(F.substring_index(value, '"', -2), '"'))
    return F.when(
        value.rlike(_PRODUCER_JSON_PATTERN),
        F.struct(amount.alias("amount"), time.alias("time")),
    )
