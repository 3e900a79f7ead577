"""Enrich purchases with user profiles and other buyer attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.domain import profiles
from logtally.domain.balances import in_64_bits, wide_amount
from logtally.functions.text import extract_field
from logtally.operators.as_of import fold_as_of
from logtally.operators.hot_keys import JoinType
from logtally.operators.lookup import lookup_join
from logtally.operators.ranking import top_per_group
from logtally.operators.scan import running_max, running_sum
from logtally.operators.sizing import materialize_if_expensive
from logtally.sources.records import (
    POSITION_COLUMNS,
    has_key_and_value,
    log_order_struct,
)


def to_purchases(records: DataFrame, *columns: str) -> DataFrame:
    """Select position, ``user_name`` and ``purchase`` from records with both a key and a value."""
    aliased_cols = (
        F.col("msg_key").alias("user_name"),
        F.col("msg_value").alias("purchase"),
    )
    return records.filter(has_key_and_value()).select(
        *POSITION_COLUMNS, *aliased_cols, *columns
    )


def purchases(log: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated purchases in a log."""
    return to_purchases(log, *columns).distinct()


def get_purchase_times(log: DataFrame) -> DataFrame:
    """Return each distinct purchase's buyer and time, dropping the payload before the shuffle."""
    return to_purchases(log, "msg_ts").drop("purchase").distinct()


def with_profile(
    purchases: DataFrame,
    users: DataFrame,
    how: JoinType = "left",
    by: str = "user_name",
) -> DataFrame:
    """Add the user's ``profile``, using column `by` as the join key."""
    return lookup_join(
        purchases, users.select(F.col("user_name").alias(by), "profile"), [by], how
    )


def with_current_profile(
    purchases: DataFrame,
    profile_log: DataFrame,
    how: JoinType = "left",
    by: str = "user_name",
) -> DataFrame:
    """Deduplicate purchases and add each user's current ``profile`` from the full profile log.

    For a large log, the user table is materialized first so that the broadcast decision is based
    on the table's actual size.
    """
    users = profiles.build_user_table(profile_log).select(
        F.col("user_name").alias(by), "profile"
    )
    return lookup_join(
        purchases, materialize_if_expensive(users), [by], how, drop_copies=True
    )


def with_recipient(purchases: DataFrame) -> DataFrame:
    """Keep gift purchases and add the ``recipient`` parsed from their ``for`` field."""
    gifts = purchases.withColumn("recipient", extract_field(F.col("purchase"), "for"))
    return gifts.filter(F.col("recipient").isNotNull())


def enriched_text() -> Column:
    """Format a purchase and profile as ``enriched``, rendering a missing profile as ``null``."""
    profile = F.coalesce("profile", F.lit("null"))
    return F.concat(F.lit("Purchase="), "purchase", F.lit(",UserInfo="), profile).alias(
        "enriched"
    )


def has_profile() -> Column:
    """Return a predicate that is true if a profile was found.

    The enriched text is ambiguous here because a profile can be the literal string ``null``.
    """
    return F.col("profile").isNotNull()


def with_profile_as_of(purchases: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Add the latest ``profile``, in log order, timestamped at or before each purchase."""
    versions = profiles.extract_profile_updates(profile_log, "msg_ts").distinct()
    versions = versions.withColumn("version", log_order_struct("profile")).drop(
        "profile"
    )
    matched = fold_as_of(
        purchases, versions, "user_name", "msg_ts", last=running_max("version")
    )
    return matched.select(*purchases.columns, "last.profile")


def with_balance_as_of(purchases: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the buyer's ``n_txns`` and ``balance`` as of the purchase time.

    A balance that overflows bigint becomes null.
    """
    events = transactions.withColumnsRenamed(
        {"customer": "user_name", "txn_time": "msg_ts"}
    )
    matched = fold_as_of(
        purchases,
        events,
        "user_name",
        "msg_ts",
        n_txns=running_sum(F.col("amount").isNotNull().cast("int")),
        balance=running_sum(F.coalesce(wide_amount(), F.lit(0))),
    )
    return in_64_bits(matched)


def find_unmatched_buyers(purchase_log: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Return buyers without a profile, with the reason, purchase count and purchase time range."""
    by_buyer = get_purchase_times(purchase_log).groupBy("user_name")
    buyers = by_buyer.agg(
        F.count("*").alias("n_purchases"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    user_status = profiles.extract_profile_updates(profile_log).groupBy("user_name")
    user_status = user_status.agg(
        F.max_by(has_profile(), log_order_struct()).alias("is_live")
    )
    reason = F.when(F.col("is_live").isNull(), "never_seen").when(
        ~F.col("is_live"), "deleted"
    )
    return (
        buyers.join(user_status, "user_name", "left")
        .select(
            "user_name", reason.alias("reason"), "n_purchases", "first_ts", "last_ts"
        )
        .dropna(subset="reason")
    )


def top_products_by_city(
    purchase_log: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return each city's top `k` products by purchase count, with buyer count and revenue."""
    cents = extract_field(F.col("purchase"), "cents")
    cents = F.when(cents.rlike(r"\A\d{1,9}\z"), cents.cast("bigint")).otherwise(0)
    sales = to_purchases(purchase_log).select(
        *POSITION_COLUMNS,
        "user_name",
        extract_field(F.col("purchase"), "product").alias("product"),
        cents.alias("cents"),
    )
    # Pre-aggregate by buyer and product to shrink the join and avoid a distinct count of buyers.
    group_keys = ["user_name", "product"]
    buyer_totals = (
        sales.dropna(subset="product")
        .distinct()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_purchases"), F.sum("cents").alias("cents"))
    )
    cities = users.select(
        "user_name", extract_field(F.col("profile"), "city").alias("city")
    ).dropna()
    products = (
        lookup_join(
            materialize_if_expensive(buyer_totals),
            cities,
            ["user_name"],
            "inner",
            identity=group_keys,
        )
        .groupBy("city", "product")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            F.count("*").alias("n_buyers"),
            F.sum("cents").alias("total_cents"),
        )
    )
    top_products = top_per_group(
        products, ["city"], [F.desc("n_purchases"), "product"], k
    )
    return top_products.select(
        "city", "place", "product", "n_purchases", "n_buyers", "total_cents"
    )
