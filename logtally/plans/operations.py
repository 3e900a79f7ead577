"""Plans for operating and monitoring the topics and applications."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import colors, topics, words
from logtally.domain.transactions import is_ok, parse_transactions
from logtally.jobs.balance_keeper import BalanceKeeper
from logtally.jobs.catalog import create
from logtally.jobs.color_counter import ColorCounter
from logtally.jobs.purchase_enricher import PurchaseEnricher
from logtally.jobs.topic_ingest import TopicIngest
from logtally.jobs.word_counter import WordCounter
from logtally.operators.sizing import removes_its_stages
from logtally.plans.bank import TRANSACTIONS
from logtally.plans.colors import VOTES
from logtally.plans.profiles import PROFILES, PURCHASES
from logtally.plans.words import LINES
from logtally.sources.records import (
    WIRE_SCHEMA,
    has_key_and_value,
    read_archive,
    read_commits,
)
from logtally.streaming.application import Application, run_applications, running
from logtally.streaming.replay import (
    Input,
    Replay,
    all_at_start,
    in_any_order,
    replay,
    run_replayed,
)

WIRE_RECORDS = "wire_records"
INPUT_LOGS = {
    "lines": LINES,
    "votes": VOTES,
    "transactions": TRANSACTIONS,
    "purchases": PURCHASES,
    "profiles": PROFILES,
}
KEYED_LOGS = (TRANSACTIONS, PURCHASES, PROFILES)
ALL_LOGS = (LINES, VOTES, *KEYED_LOGS)
MAIN_JOBS = (WordCounter.job, ColorCounter.job, BalanceKeeper.job, PurchaseEnricher.job)


def topic_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each log partition for redeliveries, offset gaps, nulls and out-of-order timestamps."""
    return topics.partition_health(_read_logs(spark, sf_dir, ALL_LOGS))


@removes_its_stages
def topic_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent keys in each keyed log."""
    return topics.top_keys(_read_logs(spark, sf_dir, KEYED_LOGS), 10)


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report consumer lag: the backlog each stopped application would read on restart."""
    return topics.pending_records(
        _read_logs(spark, sf_dir, ALL_LOGS), read_commits(spark, sf_dir)
    )


def topic_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the ``wire_records`` byte stream as text per topic, with a restart; return the records."""
    wire_input = in_any_order(spark, sf_dir, WIRE_RECORDS, WIRE_SCHEMA)
    return run_replayed(TopicIngest, spark, wire=wire_input).records()


def all_jobs_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four main applications concurrently, then rerun them without new input.

    Returns each job's counts of input records, valid records and published rows.
    """
    with replay(spark, **_build_inputs(spark, sf_dir)) as feed:
        applications = _create_main_applications(spark, feed)
        feed.play(*applications)
        run_applications(*applications)

    word_counter, color_counter, balance_keeper, enricher = applications
    logs = _read_logs(spark, sf_dir, ALL_LOGS)
    parsed_transactions = parse_transactions(logs[TRANSACTIONS])
    reconcile_args = {
        "word_count_job": (logs[LINES], words.has_words(), word_counter.totals()),
        "fav_color_job": (logs[VOTES], colors.is_vote(), color_counter.counts()),
        "bank_balance_job": (parsed_transactions, is_ok(), balance_keeper.balances()),
        "enrich_purchases_job": (
            logs[PURCHASES],
            has_key_and_value(),
            enricher.both_outputs(),
        ),
    }
    job_counts = (
        topics.reconcile(*args).select(F.lit(job_name).alias("job_name"), "*")
        for job_name, args in reconcile_args.items()
    )
    return reduce(DataFrame.unionByName, job_counts)


def job_progress_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four main applications and report per-batch progress while they are still active."""
    with replay(spark, **_build_inputs(spark, sf_dir)) as feed:
        applications = _create_main_applications(spark, feed)
        with running(*applications):
            feed.step_through(feed.slices, *applications)
            return reduce(
                DataFrame.unionByName, (app.progress() for app in applications)
            )


def _read_logs(
    spark: SparkSession, sf_dir: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: read_archive(spark, sf_dir, name) for name in names}


def _build_inputs(spark: SparkSession, sf_dir: str) -> dict[str, Input]:
    return {
        name: (all_at_start if log == PROFILES else in_any_order)(spark, sf_dir, log)
        for name, log in INPUT_LOGS.items()
    }


def _create_main_applications(spark: SparkSession, feed: Replay) -> list[Application]:
    return [create(spark, job, feed.settings(job)) for job in MAIN_JOBS]
