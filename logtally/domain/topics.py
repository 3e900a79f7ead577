"""Log audits: partition health, key skew, consumer lag and reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.lookup import lookup_join
from logtally.operators.ranking import top_per_group
from logtally.operators.scan import max_before, running_sum, scan
from logtally.operators.sizing import materialize_if_expensive
from logtally.sources.records import POSITION_COLUMNS

_PARTITION_KEYS = ("log_name", "partition_no")


def partition_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Report redeliveries, offset range and gaps, nulls and out-of-order records per partition."""
    is_null_key = F.isnull("msg_key").alias("no_key")
    is_null_value = F.isnull("msg_value").alias("no_value")
    all_logs = _union_logs(logs, "msg_ts", is_null_key, is_null_value)
    records = scan(
        all_logs.groupBy(*all_logs.columns).agg(F.count("*").alias("deliveries")),
        _PARTITION_KEYS,
        ["log_offset"],
        # Sum here so that both scan passes need this column and reuse the upstream shuffle.
        rows_so_far=running_sum("deliveries"),
        offset_before=max_before("log_offset"),
        latest_before=max_before("msg_ts"),
    )
    return records.groupBy(*_PARTITION_KEYS).agg(
        F.max("rows_so_far").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count_if(F.col("log_offset") > F.col("offset_before") + 1).alias("n_gaps"),
        F.count_if("no_key").alias("null_keys"),
        F.count_if("no_value").alias("null_values"),
        F.count_if(F.col("msg_ts") < F.col("latest_before")).alias("n_out_of_order"),
    )


def top_keys(logs: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Return each log's top `k` keys by record count, with their share and partition count."""
    partition_counts = (
        _union_logs(logs, "msg_key")
        .distinct()
        .groupBy(*_PARTITION_KEYS, "msg_key")
        .count()
    )
    key_counts = materialize_if_expensive(
        partition_counts.groupBy("log_name", "msg_key").agg(
            F.sum("count").alias("n_records"), F.count("*").alias("n_partitions")
        )
    )
    totals = key_counts.groupBy("log_name").agg(F.sum("n_records").alias("total"))
    non_null_keys = key_counts.dropna(subset="msg_key")
    top = top_per_group(
        non_null_keys, ["log_name"], [F.desc("n_records"), "msg_key"], k
    )
    share = (F.col("n_records") / F.col("total")).alias("key_share")
    return top.join(totals, "log_name").select(
        "log_name", "place", "msg_key", "n_records", share, "n_partitions"
    )


def pending_records(logs: Mapping[str, DataFrame], commits: DataFrame) -> DataFrame:
    """Return the count and oldest timestamp of pending records per application and partition.

    Offsets have gaps, so lag is measured by counting records. Without a committed offset, all
    records are pending. Only pending rows are shuffled for deduplication, so cost scales with lag.
    """
    commits = commits.filter(F.col("topic").isin(*logs)).select(
        "app_id", F.col("topic").alias("log_name"), "partition_no", "next_offset"
    )
    consumers = commits.select("log_name", "app_id").distinct()
    consumer_keys = ["app_id", *_PARTITION_KEYS]
    records = lookup_join(_union_logs(logs, "msg_ts"), consumers, ["log_name"], "inner")
    records = lookup_join(records, commits, consumer_keys)
    is_pending = F.col("next_offset").isNull() | (
        F.col("log_offset") >= F.col("next_offset")
    )
    # Union the commits as placeholder rows so that partitions with zero lag still appear.
    return (
        records.filter(is_pending)
        .distinct()
        .unionByName(commits, allowMissingColumns=True)
        .groupBy(*consumer_keys, "next_offset")
        .agg(
            F.count("log_offset").alias("n_pending"),
            F.min("msg_ts").alias("oldest_pending_ts"),
        )
        .withColumnRenamed("log_name", "topic")
    )


def reconcile(log: DataFrame, is_used: Column, results: DataFrame) -> DataFrame:
    """Return a single row with a job's counts of records read, records used and result rows.

    Counts are computed from the data because Spark's own metrics double-count retried tasks.
    """
    records = log.select(*POSITION_COLUMNS, is_used.alias("is_used")).distinct()
    combined = records.unionByName(
        results.select(F.lit(1).alias("result")), allowMissingColumns=True
    )
    return combined.agg(
        F.count("log_offset").alias("records_read"),
        F.count_if("is_used").alias("records_used"),
        F.count("result").alias("result_rows"),
    )


def _union_logs(logs: Mapping[str, DataFrame], *columns: str | Column) -> DataFrame:
    tagged_logs = (
        log.select(F.lit(name).alias("log_name"), *POSITION_COLUMNS, *columns)
        for name, log in logs.items()
    )
    return reduce(DataFrame.unionByName, tagged_logs)
