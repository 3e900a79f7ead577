"""Plans over ``bank_transactions``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import balances, transaction_checks
from logtally.domain.transactions import (
    select_customer_positions,
    parse_transactions,
    get_unique_transactions,
)
from logtally.jobs import balance_keeper, transaction_intake
from logtally.jobs.balance_keeper import (
    BALANCES,
    BALANCES_LOG,
    BalanceAlerts,
    BalanceChangelog,
    BalanceKeeper,
)
from logtally.jobs.catch_up import (
    catch_up,
    committed_offsets,
    merge_action,
    filter_processed,
    run_until_caught_up,
)
from logtally.jobs.producer import TRANSACTIONS_LOG, produce
from logtally.operators.sizing import removes_its_stages, repartition_small_input
from logtally.sources.connectors import FolderSink
from logtally.sources.files import new_work_folder
from logtally.sources.records import POSITION_COLUMNS, read_archive, read_commits
from logtally.sources.store import Store, save_table
from logtally.streaming.replay import in_any_order, run_in_place, run_replayed

TRANSACTIONS = "bank_transactions"
LOOKUP_CUSTOMERS = ("quorvane_pay", "tavmireth", "TAVMIRETH", "never seen", "")
GENERATED_CUSTOMERS = ("customer_a", "customer_b", "customer_c")
GENERATED_FROM = datetime(2024, 4, 1, tzinfo=UTC)
GENERATED_SEED = 42


def txn_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route records to a typed table or quarantine and return each record's status."""
    store = Store(spark, new_work_folder(spark, "transactions"))
    with store.commit() as commit:
        transaction_intake.route_records(
            commit, repartition_small_input(_read_transaction_log(spark, sf_dir))
        )
    return transaction_intake.read_record_statuses(store)


def txn_generate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and publish one random transaction per log row, then read them back."""
    sink = FolderSink(new_work_folder(spark, "produced"))
    n_records = _read_transaction_log(spark, sf_dir).count()
    produce(spark, n_records, GENERATED_CUSTOMERS, GENERATED_FROM, GENERATED_SEED, sink)
    generated_df = parse_transactions(sink.read(spark, TRANSACTIONS_LOG))
    return generated_df.select("seq_no", "msg_key", "txn_time", "amount", "msg_value")


def bank_balance(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild each customer's transaction count, balance and latest timestamp from the full log."""
    balances_df = balances.balances(
        _read_transactions(spark, sf_dir, "amount", "txn_time")
    )
    return save_table(balances.in_64_bits(balances_df), output)


def bank_balance_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final balances in their published format: customer key and JSON state."""
    balances_df = balances.balances(
        _read_transactions(spark, sf_dir, "amount", "txn_time")
    )
    return balance_keeper.to_records(balances_df).select("msg_key", "msg_value")


def bank_balance_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's running balance state after every transaction."""
    transactions_df = _read_transactions(spark, sf_dir, "amount", "txn_time")
    running_df = balances.running_balances(
        transactions_df,
        outline=select_customer_positions(_read_transaction_log(spark, sf_dir)),
    )
    return balances.in_64_bits(running_df).select(
        *POSITION_COLUMNS, "customer", *balances.STATE_COLUMNS
    )


@removes_its_stages
def bank_balance_no_overdraft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute balances, rejecting withdrawals that would cause an overdraft."""
    transactions_df = _read_transactions(spark, sf_dir, "amount")
    return balances.balances_without_overdraft(
        transactions_df,
        outline=select_customer_positions(_read_transaction_log(spark, sf_dir)),
    )


def bank_daily_statement(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's daily statements."""
    statements_df = balances.daily_statements(
        _read_transactions(spark, sf_dir, "amount", "txn_time")
    )
    return save_table(statements_df, output)


def balance_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each customer's balance trend and forecast the balance one week ahead."""
    return balances.forecast(_read_transactions(spark, sf_dir, "amount", "msg_ts"))


def bank_balance_overflow_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers whose published balance overflowed in a 32-bit balance keeper."""
    transactions_df = _read_transactions(spark, sf_dir, "amount")
    return transaction_checks.find_overflows(
        transactions_df,
        outline=select_customer_positions(_read_transaction_log(spark, sf_dir)),
    )


@removes_its_stages
def txn_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions whose amount is an outlier for that customer."""
    return transaction_checks.find_amount_outliers(
        _read_transactions(spark, sf_dir, "amount")
    )


@removes_its_stages
def txn_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily median, p90 and p99 of transaction amounts."""
    transactions_df = _read_transactions(spark, sf_dir, "amount", "txn_time")
    return transaction_checks.daily_amount_quantiles(
        transactions_df, p50=0.5, p90=0.9, p99=0.99
    )


def txn_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that a producer published more than once, which inflate balances."""
    return transaction_checks.find_resent_transactions(
        _read_transaction_log(spark, sf_dir)
    )


def txn_late_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the count and delay of out-of-order transactions per customer."""
    transactions_df = _read_transactions(spark, sf_dir, "txn_time")
    return transaction_checks.count_late_transactions(
        transactions_df,
        outline=select_customer_positions(_read_transaction_log(spark, sf_dir)),
    )


def bank_balance_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish balances as of the committed offsets, restore them, and merge in later records."""
    log_df = _read_transaction_log(spark, sf_dir)
    folder = new_work_folder(spark, "balances")
    sink = FolderSink(f"{folder}/output")
    store = Store(spark, f"{folder}/tables")
    offsets = committed_offsets(
        read_commits(spark, sf_dir), BalanceKeeper.job, TRANSACTIONS
    )
    snapshot_df = balances.balances(
        get_unique_transactions(
            filter_processed(repartition_small_input(log_df), offsets),
            "amount",
            "txn_time",
        )
    )
    sink.publish(BALANCES_LOG, balance_keeper.to_records(snapshot_df), batch_id=0)

    published_df = sink.read_last(spark, BALANCES_LOG)
    restored_df = balance_keeper.restore_balances(store, published_df, offsets)
    before_df = balances.in_64_bits(restored_df).select(
        "customer",
        F.col("n_txns").alias("n_before"),
        F.col("balance").alias("balance_before"),
    )
    run_until_caught_up(catch_up, store, log_df, balance_keeper.add_records)
    return (
        balances.in_64_bits(store.read(BALANCES))
        .join(before_df, "customer", "left")
        .select(
            "customer",
            "balance_before",
            *balances.STATE_COLUMNS,
            merge_action("n_before", "n_txns"),
        )
    )


def txn_repair_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store balances and quarantined records, then merge in records with repairable timestamps."""
    store = Store(spark, new_work_folder(spark, "balances"))
    with store.commit() as commit:
        transaction_intake.book_records(
            commit, repartition_small_input(_read_transaction_log(spark, sf_dir))
        )
    run_until_caught_up(transaction_intake.replay_quarantine, store)
    repaired_counts_df = (
        store.read(transaction_intake.REPAIRED).groupBy("customer").count()
    )
    return (
        balances.in_64_bits(store.read(BALANCES))
        .join(repaired_counts_df, "customer", "left")
        .select(
            "customer",
            F.coalesce("count", F.lit(0)).alias("n_repaired"),
            *balances.STATE_COLUMNS,
        )
    )


def bank_balance_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the balance keeper as a stream, with a restart; return the latest published states."""
    log = in_any_order(spark, sf_dir, TRANSACTIONS)
    return run_replayed(BalanceKeeper, spark, transactions=log).balances()


def bank_balance_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the balance keeper, then look up customers in its Spark state store."""
    job = run_in_place(BalanceKeeper, spark, sf_dir, transactions=TRANSACTIONS)
    return job.lookup(LOOKUP_CUSTOMERS)


def bank_balance_changelog_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the state after every transaction, with a restart; return the published changelog."""
    return run_replayed(
        BalanceChangelog, spark, transactions=_read_transaction_log(spark, sf_dir)
    ).steps()


def balance_alerts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream alerts for overdrawn and recovered balances; return all published alerts."""
    return run_replayed(
        BalanceAlerts, spark, transactions=_read_transaction_log(spark, sf_dir)
    ).alerts()


def _read_transaction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_archive(spark, sf_dir, TRANSACTIONS)


def _read_transactions(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return get_unique_transactions(
        repartition_small_input(_read_transaction_log(spark, sf_dir)), *columns
    )
