"""Multi-job plans: jobs chained through topics, and failover to a standby instance."""

import math
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain.balances import STATE_COLUMNS, in_64_bits
from logtally.domain.transactions import parse_transactions
from logtally.jobs.balance_keeper import BALANCES_LOG, BalanceKeeper, from_records
from logtally.jobs.catch_up import committed_offsets, is_processed
from logtally.jobs.color_counter import (
    COUNTS_LOG,
    VOTES_LOG,
    ColorCounter,
    VotePublisher,
    VoteTopicCounter,
)
from logtally.jobs.output_collector import OutputCollector
from logtally.jobs.producer import (
    TRANSACTIONS_LOG,
    produce,
    start_producing,
    stop_producing,
)
from logtally.jobs.purchase_enricher import INNER_LOG, LEFT_LOG, PurchaseEnricher
from logtally.jobs.topic_ingest import TopicIngest
from logtally.jobs.word_counter import TOTALS_LOG, WordCounter
from logtally.operators.keyed import latest_by_key
from logtally.operators.lookup import lookup_join
from logtally.plans.bank import (
    GENERATED_CUSTOMERS,
    GENERATED_FROM,
    GENERATED_SEED,
    TRANSACTIONS,
)
from logtally.plans.operations import INPUT_LOGS, WIRE_RECORDS
from logtally.sources.connectors import FolderSink
from logtally.sources.files import new_work_folder
from logtally.sources.records import WIRE_SCHEMA, read_archive, read_commits
from logtally.sources.store import VERSION_COLUMN
from logtally.streaming.application import (
    AlreadyRunningError,
    Application,
    run_applications,
    running,
)
from logtally.streaming.replay import Replay, create_live_input, in_any_order, replay

LANDED_PREFIX = "edge."
FLOW_CUSTOMERS = ("customer_a", "tavmireth", "guest")
FLOW_FROM = datetime(2024, 5, 1, tzinfo=UTC)

_FLOW_BATCHES = 5
_DRILL_LEASE_SECONDS = 8
_DRILL_FAILURE = "failure drill: stopped between writing and committing a batch"


def fav_color_chain_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish votes keyed by user, with one injected failure, and count colours from that topic only.

    Returns one row per user in the downstream application's table, with the user's record and
    partition counts in the topic and the latest published count for their colour.
    """
    with replay(spark, votes=read_archive(spark, sf_dir, INPUT_LOGS["votes"])) as feed:
        publisher = VotePublisher(spark, feed.settings(VotePublisher.job))
        topic = publisher.output.source(VOTES_LOG)
        counter = VoteTopicCounter(
            spark, feed.settings(VoteTopicCounter.job, votes=topic)
        )
        first_slice, *remaining_slices = feed.slices
        feed.deliver(first_slice)
        _run_with_injected_failure(publisher)
        with running(publisher, counter):
            feed.step_through([first_slice, *remaining_slices], publisher, counter)

    vote_stats = (
        topic.read(spark)
        .groupBy(F.col("msg_key").alias("user_name"))
        .agg(
            F.count("*").alias("n_votes"),
            F.count_distinct("partition_no").alias("n_partitions"),
        )
    )
    users = counter.users().join(vote_stats, "user_name")
    color_counts = counter.counts().withColumnRenamed("n_users", "color_users")
    enriched_users = lookup_join(users, color_counts, ["color"], identity=["user_name"])
    return enriched_users.select(
        "user_name", "color", "n_votes", "n_partitions", "color_users"
    )


def topic_chain_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw bytes into topics, run the four main applications on them, and collect the outputs."""
    with replay(
        spark, wire=in_any_order(spark, sf_dir, WIRE_RECORDS, WIRE_SCHEMA)
    ) as feed:
        ingest = TopicIngest(spark, feed.settings(TopicIngest.job))
        feed.play(ingest)
    sources = {
        name: ingest.source(LANDED_PREFIX + log) for name, log in INPUT_LOGS.items()
    }
    jobs = (WordCounter, ColorCounter, BalanceKeeper, PurchaseEnricher)
    words, colors, balances, enricher = (
        _create_catch_up_app(job, spark, feed, sources) for job in jobs
    )
    run_applications(words, colors, balances, enricher)
    outputs = {
        "words": words.output.source(TOTALS_LOG),
        "colors": colors.output.source(COUNTS_LOG),
        "balances": balances.output.source(BALANCES_LOG),
        "inner": enricher.output.source(INNER_LOG),
        "left": enricher.output.source(LEFT_LOG),
    }
    collector = _create_catch_up_app(OutputCollector, spark, feed, outputs)
    collector.run()
    return collector.holdings()


def txn_produce_consume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain balances from a topic while a batch and a streaming producer append to it.

    The topic is seeded with the archived log, and each producer generates as many records as that
    log has. The batch producer is retried and the streaming producer is restarted. Returns the
    latest published state per customer, with the count and amount of the produced transactions.
    """
    log = read_archive(spark, sf_dir, TRANSACTIONS)
    work_dir = new_work_folder(spark, "produced")
    record_count = log.count()
    sink = FolderSink(f"{work_dir}/topics")
    sink.load(TRANSACTIONS_LOG, log)
    with replay(
        spark, transactions=create_live_input(spark, sink.source(TRANSACTIONS_LOG))
    ) as feed:
        balance_keeper = BalanceKeeper(spark, feed.settings(BalanceKeeper.job))
    with running(balance_keeper):
        for _attempt in range(2):
            produce(
                spark,
                record_count,
                GENERATED_CUSTOMERS,
                GENERATED_FROM,
                GENERATED_SEED,
                sink,
            )
        rate = max(math.ceil(record_count / _FLOW_BATCHES), 1)
        producer_args = (
            spark,
            rate,
            FLOW_CUSTOMERS,
            GENERATED_SEED + 1,
            sink,
            f"{work_dir}/flow",
        )
        for stop_after in (min(rate, record_count), record_count):
            stop_producing(
                start_producing(*producer_args, count=record_count, start=FLOW_FROM),
                after=stop_after,
            )
        balance_keeper.drain()

    produced_records = sink.read(spark, TRANSACTIONS_LOG).dropna(subset="seq_no")
    produced_totals = (
        parse_transactions(produced_records)
        .groupBy("customer")
        .agg(F.count("*").alias("n_produced"), F.sum("amount").alias("produced_amount"))
    )
    return (
        balance_keeper.balances()
        .drop("balance_json")
        .join(produced_totals, "customer", "left")
        .fillna(0, ["n_produced", "produced_amount"])
        .withColumn("archived_balance", F.col("balance") - F.col("produced_amount"))
    )


def app_takeover_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that a standby `BalanceKeeper` is locked out while the primary runs, then fail over.

    The primary processes the records before the committed offsets and the standby the rest. Returns
    the latest state that each instance published for each customer.
    """
    offsets = committed_offsets(
        read_commits(spark, sf_dir), BalanceKeeper.job, TRANSACTIONS
    )
    instance_no = F.when(is_processed(offsets), 1).otherwise(2)
    with replay(
        spark, instance_no, transactions=read_archive(spark, sf_dir, TRANSACTIONS)
    ) as feed:
        settings = replace(
            feed.settings(BalanceKeeper.job), lease_seconds=_DRILL_LEASE_SECONDS
        )
        primary, standby = (
            BalanceKeeper(session, settings) for session in (spark, spark.newSession())
        )
        with running(primary):
            feed.step_through([1], primary)
            _assert_standby_locked_out(standby)
            last_primary_version = primary.store("balances").version
            # Simulate a process crash: stop the queries without releasing the lease on the app ID.
            for query in primary.queries.values():
                query.stop()
            feed.deliver(2)
            with running(standby, stand_by=True):
                standby.drain()

    published = standby.output.read(spark, BALANCES_LOG).withColumn(
        "instance_no",
        F.when(F.col(VERSION_COLUMN) <= last_primary_version, 1).otherwise(2),
    )
    latest = latest_by_key(published, ["instance_no", "msg_key"], [VERSION_COLUMN])
    return in_64_bits(from_records(latest, "instance_no")).select(
        "instance_no", "customer", *STATE_COLUMNS
    )


class _FailBeforeCommitSink(FolderSink):
    """Fault-injection sink that writes a batch and then fails instead of committing it."""

    def _commit(self, *args) -> None:
        raise OSError(_DRILL_FAILURE)


def _run_with_injected_failure(application: Application) -> None:
    failing_sink = _FailBeforeCommitSink(application.settings.output.path)
    try:
        type(application)(
            application.spark, replace(application.settings, output=failing_sink)
        ).run()
    except StreamingQueryException as error:
        if _DRILL_FAILURE not in str(error):
            raise


def _assert_standby_locked_out(standby: Application) -> None:
    for action in (standby.run, standby.reset):
        try:
            action()
        except AlreadyRunningError:
            continue
        raise RuntimeError(f"{standby.settings.app_id} has had two owners at once")


def _create_catch_up_app(
    job: type[Application], spark: SparkSession, feed: Replay, inputs: dict
) -> Application:
    return job(spark, replace(feed.settings(job.job, **inputs), until_caught_up=True))
