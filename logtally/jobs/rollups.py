"""Streaming aggregations of transactions by customer attributes."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain import colors
from logtally.domain.balances import WIDE_DECIMAL, in_64_bits, wide_amount
from logtally.functions.instants import interval_start
from logtally.functions.text import extract_field
from logtally.jobs.balance_keeper import transaction_stream
from logtally.jobs.purchase_enricher import UserTableReader
from logtally.operators.keyed import (
    combine_by_sum,
    combine_by_column,
    drop_noop_changes,
    with_retractions,
)
from logtally.sources.connectors import OutputLog
from logtally.sources.records import log_order_struct, select_keys
from logtally.sources.store import Table
from logtally.streaming.application import Application, Batch
from logtally.streaming.keyed_state import StateLookup

_VOTE_TYPE = "struct<log_offset: bigint, partition_no: int, color: string>"
_TOTALS_SCHEMA = f"n_customers bigint, n_txns bigint, balance {WIDE_DECIMAL}"

CUSTOMERS = Table(
    "customers",
    f"customer string, n_txns bigint, balance {WIDE_DECIMAL}, vote {_VOTE_TYPE}",
    keys=("customer",),
)
COLOR_TOTALS = Table("color_totals", f"color string, {_TOTALS_SCHEMA}", keys=("color",))
TIER_TOTALS = Table(
    "tier_totals",
    f"hour_start timestamp, tier string, n_txns bigint, total_amount {WIDE_DECIMAL}",
    keys=("hour_start", "tier"),
)

COLOR_TOTALS_LOG = OutputLog("color_totals", "msg_key string, msg_value string")


class BalanceByColor(Application):
    """Publishes updated customer counts, transaction counts and balances per favourite colour.

    Both streams update one row per customer. Each changed row is retracted from its old group and
    added to its new one, so a vote moves the whole balance and the streams may interleave freely.
    """

    job = "balance_by_color"
    input_names = ("transactions", "votes")
    output_logs = (COLOR_TOTALS_LOG,)

    def _start_queries(self) -> None:
        records = self._records("transactions")
        votes = colors.extract_votes(self._records("votes")).select(
            F.col("user_name").alias("customer"),
            log_order_struct("color").alias("vote"),
        )
        events = transaction_stream(records).unionByName(
            votes, allowMissingColumns=True
        )
        lookup_keys = select_keys(records, "customer").unionByName(
            votes.select("customer")
        )
        self._each_batch(
            "totals", events, self._add, StateLookup(CUSTOMERS, lookup_keys)
        )

    def _add(self, batch: Batch) -> None:
        updates = batch.rows.groupBy("customer").agg(
            F.count("amount").alias("n_txns"),
            F.coalesce(F.sum(wide_amount()), F.lit(0)).alias("balance"),
            F.max("vote").alias("vote"),
        )
        combine = combine_by_column(
            n_txns=operator.add, balance=operator.add, vote=F.greatest
        )
        customer_changes = batch.merge(updates, combine)
        sign = F.col("sign")
        deltas = (
            with_retractions(customer_changes)
            .filter(F.col("n_txns") > 0)
            .groupBy(F.coalesce("vote.color", F.lit(colors.NO_COLOR)).alias("color"))
            .agg(
                F.sum(sign).alias("n_customers"),
                F.sum(sign * F.col("n_txns")).alias("n_txns"),
                F.sum(sign * F.col("balance")).alias("balance"),
            )
        )
        measures = ("n_customers", "n_txns", "balance")
        totals = drop_noop_changes(
            batch.commit.merge(COLOR_TOTALS, deltas, combine_by_sum(*measures))
        )
        value = F.to_json(F.struct(*measures)).alias("msg_value")
        batch.publish(
            COLOR_TOTALS_LOG, totals.select(F.col("color").alias("msg_key"), value)
        )

    def totals(self) -> DataFrame:
        """Return the latest published totals for each group that has customers."""
        published = self.output.read_last(self.spark, COLOR_TOTALS_LOG)
        decoded = published.withColumn(
            "totals", F.from_json("msg_value", _TOTALS_SCHEMA)
        )
        color_totals = decoded.select(F.col("msg_key").alias("color"), "totals.*")
        return in_64_bits(color_totals).filter(F.col("n_customers") > 0)


class HourlyTierTotals(UserTableReader):
    """Maintains a stored table of transaction counts and sums per hour and customer tier.

    There is no watermark: a transaction is added to its event-time hour however late it arrives.
    """

    job = "hourly_tier_totals"
    input_names = ("transactions", "profiles")

    def _start_queries(self) -> None:
        records = self._records("transactions")
        user_lookup = self._start_user_table(select_keys(records, "user_name"))
        self._each_batch(
            "totals", transaction_stream(records, "txn_time"), self._add, user_lookup
        )

    def _add(self, batch: Batch) -> None:
        # Pre-aggregate to one row per customer and hour so that hot keys do not skew the join.
        hour_start = interval_start(F.col("txn_time")).alias("hour_start")
        hourly_totals = batch.rows.groupBy(
            F.col("customer").alias("user_name"), hour_start
        ).agg(F.count("*").alias("n_txns"), F.sum(wide_amount()).alias("total_amount"))
        tiers = batch.known.rows.select(
            "user_name", extract_field(F.col("profile"), "tier").alias("tier")
        )
        measures = ("n_txns", "total_amount")
        deltas = (
            hourly_totals.join(tiers, "user_name", "left")
            .fillna({"tier": "unknown"})
            .groupBy(*TIER_TOTALS.keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        batch.commit.merge(TIER_TOTALS, deltas, combine_by_sum(*measures))

    def totals(self) -> DataFrame:
        """Return the stored totals per hour and tier."""
        return in_64_bits(self.store("totals").read(TIER_TOTALS), "total_amount")
