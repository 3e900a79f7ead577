"""Customer analytics plans that span multiple logs."""

from pyspark.sql import DataFrame, SparkSession

from logtally.domain import balances, colors, customers, enrichment, profiles
from logtally.domain.segments import SegmentModel, customer_features
from logtally.domain.transactions import get_unique_transactions
from logtally.jobs.rollups import BalanceByColor, HourlyTierTotals
from logtally.operators.sizing import (
    materialize,
    removes_its_stages,
    repartition_small_input,
)
from logtally.plans.bank import TRANSACTIONS
from logtally.plans.colors import VOTES
from logtally.plans.profiles import PROFILES, PURCHASES
from logtally.sources.files import new_work_folder
from logtally.sources.records import read_archive
from logtally.sources.store import save_table
from logtally.streaming.replay import all_at_start, in_any_order, replay, run_replayed


def customer_overview(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per user with profile, favourite colour, balance and purchases."""
    overview = customers.build_customer_overview(
        profiles.build_user_table(read_archive(spark, sf_dir, PROFILES)),
        colors.get_latest_favorites(
            colors.extract_votes(read_archive(spark, sf_dir, VOTES))
        ),
        balances.in_64_bits(
            balances.balances(_read_transactions(spark, sf_dir, "amount", "txn_time"))
        ),
        enrichment.get_purchase_times(read_archive(spark, sf_dir, PURCHASES)),
    )
    return save_table(overview, output)


def active_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users across transactions and purchases."""
    transactions, purchases = (
        read_archive(spark, sf_dir, name) for name in (TRANSACTIONS, PURCHASES)
    )
    return customers.estimate_active_users(transactions.unionByName(purchases))


@removes_its_stages
def gift_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components in the graph of users linked by gifts."""
    return customers.find_gift_components(
        enrichment.to_purchases(read_archive(spark, sf_dir, PURCHASES))
    )


@removes_its_stages
def customer_segments(
    spark: SparkSession, sf_dir: str, model: str | None = None
) -> DataFrame:
    """Fit and save a four-segment model, then reload it and assign each customer to a segment."""
    features = materialize(
        customer_features(_read_transactions(spark, sf_dir, "amount"))
    )
    model_dir = model or new_work_folder(spark, "segment-model")
    SegmentModel.fit(features).save(spark, model_dir)
    return SegmentModel.load(spark, model_dir).assign(features)


def balance_by_color_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate balances by favourite colour from two streams; return the latest published totals."""
    rollup = run_replayed(
        BalanceByColor,
        spark,
        transactions=in_any_order(spark, sf_dir, TRANSACTIONS),
        votes=in_any_order(spark, sf_dir, VOTES),
    )
    return rollup.totals()


def txn_tier_hourly_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the transaction stream by hour and customer tier; return the totals table."""
    profile_input = all_at_start(spark, sf_dir, PROFILES)
    transaction_input = in_any_order(spark, sf_dir, TRANSACTIONS)
    with replay(spark, profiles=profile_input, transactions=transaction_input) as feed:
        rollup = HourlyTierTotals(
            spark, feed.settings(HourlyTierTotals.job), follow_profiles=False
        )
        feed.play(rollup)
    return rollup.totals()


def _read_transactions(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return get_unique_transactions(
        repartition_small_input(read_archive(spark, sf_dir, TRANSACTIONS)), *columns
    )
