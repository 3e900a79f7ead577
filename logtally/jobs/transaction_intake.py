"""Route raw transactions to a typed table or a quarantine, and replay quarantined records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain.transactions import (
    OK,
    SKIPPED,
    is_ok,
    parse_transactions,
    get_malformed_records,
)
from logtally.jobs.balance_keeper import merge_transactions
from logtally.operators.sizing import materialize
from logtally.sources.files import scratch_folder
from logtally.sources.records import POSITION_COLUMNS, POSITION_SCHEMA
from logtally.sources.store import Commit, Store, Table

_TRANSACTION_SCHEMA = (
    f"{POSITION_SCHEMA}, customer string, amount bigint, txn_time timestamp"
)

TRANSACTIONS = Table("transactions", _TRANSACTION_SCHEMA)
REPAIRED = Table("repaired", _TRANSACTION_SCHEMA)
QUARANTINE = Table(
    "quarantine", f"{POSITION_SCHEMA}, msg_key string, msg_value string, reason string"
)
SKIPPED_RECORDS = Table("skipped", f"{POSITION_SCHEMA}, customer string")


def route_records(commit: Commit, log: DataFrame) -> DataFrame:
    """Parse each record once and append it to `TRANSACTIONS`, `QUARANTINE` or `SKIPPED_RECORDS`.

    Returns the appended transactions. Usable as a `catch_up` step.
    """
    parsed = parse_transactions(log.select(*POSITION_COLUMNS, "msg_key", "msg_value"))
    # Only the quarantine needs the raw text, so null it out for valid transactions.
    raw_columns = {
        name: F.when(~is_ok(), F.col(name)) for name in ("msg_key", "msg_value")
    }
    with scratch_folder(log.sparkSession, "parsed") as scratch_dir:
        parsed = materialize(
            parsed.withColumns(raw_columns).distinct(), f"{scratch_dir}/records"
        )
        commit.append(QUARANTINE, get_malformed_records(parsed))
        commit.append(SKIPPED_RECORDS, parsed.filter(F.col("status") == SKIPPED))
        return commit.append(TRANSACTIONS, parsed.filter(is_ok()))


def book_records(commit: Commit, log: DataFrame) -> DataFrame:
    """Route new records and merge the valid ones into the balances. Usable as a `catch_up` step."""
    return merge_transactions(commit, route_records(commit, log))


def read_record_statuses(store: Store) -> DataFrame:
    """Return the ``status`` of each routed record, with amount and time for valid transactions."""
    store = store.snapshot()
    accepted = store.read(TRANSACTIONS).unionByName(store.read(REPAIRED))
    skipped = store.read(SKIPPED_RECORDS).withColumn("status", F.lit(SKIPPED))
    quarantined = store.read(QUARANTINE).withColumnsRenamed(
        {"msg_key": "customer", "reason": "status"}
    )
    return (
        accepted.withColumn("status", F.lit(OK))
        .unionByName(skipped, allowMissingColumns=True)
        .unionByName(quarantined, allowMissingColumns=True)
        .select(*POSITION_COLUMNS, "customer", "status", "amount", "txn_time")
    )


def replay_quarantine(store: Store) -> bool:
    """Merge quarantined records whose timestamp has a UTC offset or no zone into the balances.

    They move to `REPAIRED` in the same commit, so none can be merged twice. Returns False without
    committing if no record can be repaired.
    """
    reparsed = parse_transactions(store.read(QUARANTINE), repair_times=True)
    if reparsed.filter(is_ok()).isEmpty():
        return False
    with store.commit() as commit:
        merge_transactions(commit, commit.append(REPAIRED, reparsed.filter(is_ok())))
        commit.replace(QUARANTINE, reparsed.filter(~is_ok()))
    return True
