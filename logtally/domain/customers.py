"""Customer-level views across the logs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain.enrichment import with_recipient
from logtally.functions.instants import utc_date
from logtally.operators.components import connected_components
from logtally.operators.lookup import lookup_join
from logtally.operators.sketches import distinct_sketch


def build_customer_overview(
    users: DataFrame, favorites: DataFrame, balances: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return one row per user in any input, with profile, colour, balance and purchase count."""
    inputs = [
        users.select("user_name", "profile"),
        favorites.select("user_name", "color"),
        balances.withColumnRenamed("customer", "user_name"),
        purchases.groupBy("user_name").agg(F.count("*").alias("n_purchases")),
    ]
    # Each input has one row per user, so a union and an aggregation replace three full outer joins.
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
    )
    merged = unioned.groupBy("user_name").agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != "user_name")
    )
    return merged.fillna(dict.fromkeys(["n_txns", "balance", "n_purchases"], 0))


def estimate_active_users(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct keys for each UTC day and its trailing window using HyperLogLog."""
    daily_sketches = (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy(utc_date(F.col("msg_ts")).alias("day"))
        .agg(distinct_sketch("msg_key").alias("sketch"))
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    daily_users = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_later", day_offset)
        .groupBy(F.date_add("day", "days_later").alias("log_date"))
        .agg(
            F.max(daily_users).alias("day_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_users"),
        )
        .dropna(subset="day_users")
    )


def find_gift_components(purchases: DataFrame) -> DataFrame:
    """Label users in the gift graph with their connected component's id (lowest name) and size."""
    gifts = with_recipient(purchases).filter(F.col("recipient") != "")
    members = connected_components(gifts, "user_name", "recipient").toDF(
        "user_name", "circle_id"
    )
    sizes = members.groupBy("circle_id").agg(F.count("*").alias("circle_size"))
    members_with_size = lookup_join(
        members, sizes, ["circle_id"], "inner", identity=["user_name"]
    )
    return members_with_size.select("user_name", "circle_id", "circle_size")
