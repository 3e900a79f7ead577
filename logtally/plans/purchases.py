"""Plans that enrich ``user_purchases``."""

from datetime import UTC, datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import enrichment
from logtally.domain.enrichment import enriched_text, has_profile
from logtally.domain.transactions import get_unique_transactions
from logtally.jobs import purchase_enricher
from logtally.jobs.catch_up import run_until_caught_up
from logtally.jobs.purchase_enricher import LEFT_LOG, PurchaseEnricher
from logtally.operators.sizing import (
    removes_its_stages,
    materialize_if_expensive,
    repartition_small_input,
)
from logtally.plans.bank import TRANSACTIONS
from logtally.plans.profiles import PROFILES, PURCHASES, latest_by_key
from logtally.sources.files import new_work_folder
from logtally.sources.records import POSITION_COLUMNS, read_archive
from logtally.sources.store import Store
from logtally.streaming.application import running
from logtally.streaming.replay import (
    all_at_start,
    in_any_order,
    replay,
    run_side_by_side,
)

PHASE_BOUNDARIES = (
    datetime(2024, 3, 11, tzinfo=UTC),
    datetime(2024, 3, 21, tzinfo=UTC),
)


@removes_its_stages
def enrich_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join purchases to current buyer profiles, dropping unmatched purchases."""
    purchase_log, profile_log = _read_input_logs(spark, sf_dir).values()
    joined = enrichment.with_current_profile(
        enrichment.to_purchases(purchase_log), profile_log, "inner"
    )
    return joined.select(*POSITION_COLUMNS, "user_name", enriched_text())


@removes_its_stages
def enrich_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join purchases to current buyer profiles, keeping unmatched purchases."""
    purchase_log, profile_log = _read_input_logs(spark, sf_dir).values()
    return _select_enriched_with_flag(
        enrichment.with_current_profile(
            enrichment.to_purchases(purchase_log), profile_log
        )
    )


@removes_its_stages
def enrich_by_value_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join gifts to current recipient profiles, using a join key extracted from the payload."""
    purchase_log, profile_log = _read_input_logs(spark, sf_dir).values()
    gifts = enrichment.with_recipient(enrichment.to_purchases(purchase_log))
    joined = enrichment.with_current_profile(gifts, profile_log, by="recipient")
    return joined.select(*POSITION_COLUMNS, "user_name", "recipient", enriched_text())


def enrich_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each purchase to the buyer's profile as of the purchase time."""
    return _select_enriched_with_flag(_join_profiles_as_of(spark, sf_dir))


@removes_its_stages
def enrich_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store purchases enriched by an as-of join, then backfill late-arriving profiles."""
    store = Store(spark, new_work_folder(spark, "enriched-purchases"))
    purchase_enricher.write_enriched(store, _join_profiles_as_of(spark, sf_dir))
    run_until_caught_up(
        purchase_enricher.backfill,
        store,
        materialize_if_expensive(latest_by_key(spark, sf_dir)),
    )
    return purchase_enricher.read_enriched(store)


def enrich_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the buyers whose purchases the inner join drops, with the reason."""
    logs = (read_archive(spark, sf_dir, name) for name in (PURCHASES, PROFILES))
    return enrichment.find_unmatched_buyers(*logs)


@removes_its_stages
def city_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most purchased products in each city."""
    purchase_log = read_archive(spark, sf_dir, PURCHASES)
    return enrichment.top_products_by_city(
        purchase_log, latest_by_key(spark, sf_dir), 3
    )


def purchase_balance_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each purchase to the buyer's balance as of the purchase time."""
    purchase_times = enrichment.get_purchase_times(
        read_archive(spark, sf_dir, PURCHASES)
    )
    txns = get_unique_transactions(
        repartition_small_input(read_archive(spark, sf_dir, TRANSACTIONS)),
        "amount",
        "txn_time",
    )
    return enrichment.with_balance_as_of(purchase_times, txns).drop("msg_ts")


def enrich_purchases_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the user table, enrich a purchase stream across a restart and return both outputs."""
    profiles = all_at_start(spark, sf_dir, PROFILES)
    purchases = in_any_order(spark, sf_dir, PURCHASES)
    with replay(spark, profiles=profiles, purchases=purchases) as feed:
        settings = feed.settings(PurchaseEnricher.job)
        enricher = PurchaseEnricher(spark, settings, follow_profiles=False)
        feed.play(enricher)
    return enricher.both_outputs()


def enrich_refresh_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich purchases in one run of three phases, each delivering profiles before purchases."""
    msg_ts = F.col("msg_ts")
    phase_no = sum(
        ((msg_ts >= F.lit(start)).cast("int") for start in PHASE_BOUNDARIES), F.lit(1)
    )
    with replay(spark, phase_no, **_read_input_logs(spark, sf_dir)) as feed:
        enricher = PurchaseEnricher(spark, feed.settings(PurchaseEnricher.job))
        with running(enricher):
            for phase, name in product((1, 2, 3), ("profiles", "purchases")):
                feed.deliver(phase, name)
                enricher.drain()
    return enricher.enriched(LEFT_LOG, phase_no.alias("phase_no"))


def enrich_live_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich purchases while a second stream concurrently updates the user table.

    The queries are not synchronized. Each row records the ``table_version`` it was joined
    against, so rows enriched from a stale table can be identified later.
    """
    enricher = run_side_by_side(
        partial(PurchaseEnricher, load_first=False),
        spark,
        purchases=in_any_order(spark, sf_dir, PURCHASES),
        profiles=in_any_order(spark, sf_dir, PROFILES),
    )
    return enricher.enriched(LEFT_LOG, "table_version")


def _read_purchases(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return enrichment.purchases(read_archive(spark, sf_dir, PURCHASES), *columns)


def _join_profiles_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    profile_log = read_archive(spark, sf_dir, PROFILES)
    return enrichment.with_profile_as_of(
        _read_purchases(spark, sf_dir, "msg_ts"), profile_log
    )


def _select_enriched_with_flag(joined: DataFrame) -> DataFrame:
    profile_flag = has_profile().alias("has_profile")
    return joined.select(*POSITION_COLUMNS, "user_name", enriched_text(), profile_flag)


def _read_input_logs(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    topics = {"purchases": PURCHASES, "profiles": PROFILES}
    return {name: read_archive(spark, sf_dir, topic) for name, topic in topics.items()}
