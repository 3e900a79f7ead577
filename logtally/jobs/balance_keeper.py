"""Customer balance jobs: streaming state updates, changelog and alerts, plus batch merges."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.domain import balances
from logtally.domain.transactions import (
    filter_possibly_malformed,
    is_ok,
    parse_transactions,
    get_malformed_records,
    get_unique_transactions,
)
from logtally.functions.instants import epoch
from logtally.jobs.catch_up import Offsets, save_offsets
from logtally.operators.lookup import point_lookup
from logtally.sources.connectors import OutputLog
from logtally.sources.records import (
    LOG_ORDER,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    select_keys,
)
from logtally.sources.store import Commit, Store, Table
from logtally.streaming.application import Application, Batch
from logtally.streaming.keyed_state import StateLookup
from logtally.streaming.redeliveries import deduplicate_records
from logtally.streaming.saved_state import read_aggregate_state

_KEY_VALUE_SCHEMA = "msg_key string, msg_value string"

BALANCES = Table(
    "balances",
    f"customer string, n_txns bigint, balance {balances.WIDE_DECIMAL}, last_time timestamp",
    keys=("customer",),
)

BALANCES_LOG = OutputLog("balances", _KEY_VALUE_SCHEMA)
QUARANTINE_LOG = OutputLog(
    "quarantine", f"{_KEY_VALUE_SCHEMA}, {POSITION_SCHEMA}, reason string", LOG_ORDER
)
BALANCE_CHANGELOG = OutputLog(
    "balance_steps", f"{_KEY_VALUE_SCHEMA}, {POSITION_SCHEMA}", order=LOG_ORDER
)
ALERTS_LOG = OutputLog(
    "alerts",
    f"{_KEY_VALUE_SCHEMA}, {POSITION_SCHEMA}, balance {balances.WIDE_DECIMAL}",
    order=LOG_ORDER,
)


class BalanceKeeper(Application):
    """Publishes the state of each customer updated in a micro-batch as JSON.

    A second query quarantines malformed records with their failure reason.
    """

    job = "balance_keeper"
    input_names = ("transactions",)
    output_logs = (BALANCES_LOG, QUARANTINE_LOG)

    def _start_queries(self) -> None:
        records = self._records("transactions")
        self._each_batch(
            "balances",
            to_records(balances.balances(transaction_stream(records, "txn_time"))),
            lambda batch: batch.publish(BALANCES_LOG, batch.rows),
            output_mode="update",
        )
        malformed = get_malformed_records(
            parse_transactions(filter_possibly_malformed(records)), "topic"
        )
        self._each_batch(
            "quarantine",
            deduplicate_records(malformed, *malformed.columns),
            lambda batch: batch.publish(QUARANTINE_LOG, batch.rows),
        )

    def balances(self) -> DataFrame:
        """Return each customer's latest published state, both parsed and as ``balance_json``."""
        published = self.output.read_last(self.spark, BALANCES_LOG)
        states = balances.in_64_bits(from_records(published))
        return states.withColumnRenamed("msg_value", "balance_json")

    def lookup(self, customers: Sequence[str]) -> DataFrame:
        """Look up `customers` in the checkpointed state. Unknown customers get null values."""
        states = read_aggregate_state(
            self.spark,
            self.checkpoint("balances"),
            customers,
            f"customer string, n_txns bigint, balance {balances.WIDE_DECIMAL}, last_time bigint",
            "value.count",
            "value.sum",
            F.unix_micros(F.greatest("value.max", epoch())),
        ).withColumn("last_time", F.timestamp_micros("last_time"))
        return point_lookup(balances.in_64_bits(states), "customer", customers)

    def quarantine(self) -> DataFrame:
        """The unreadable records so far."""
        return self.output.read(self.spark, QUARANTINE_LOG)


class _RunningBalanceBase(Application):
    """Base class for jobs that maintain balances and compute the state after each transaction."""

    input_names = ("transactions",)

    @abstractmethod
    def _publish(self, batch: Batch, running_balances: DataFrame) -> None:
        """Publish the job's output for a micro-batch's running balances."""

    def _start_queries(self) -> None:
        records = self._records("transactions")
        stream = transaction_stream(records, "txn_time", *POSITION_COLUMNS)
        lookup = StateLookup(BALANCES, select_keys(records, "customer"))
        self._each_batch("steps", stream, self._fold, lookup)

    def _fold(self, batch: Batch) -> None:
        transactions = batch.rows
        changes = batch.merge(balances.balances(transactions), balances.add_balances)
        self._publish(
            batch,
            balances.running_balances(
                transactions, changes.select("customer", "previous.*")
            ),
        )


class BalanceChangelog(_RunningBalanceBase):
    """Publishes the customer's state after every transaction."""

    job = "balance_changelog"
    output_logs = (BALANCE_CHANGELOG,)

    def _publish(self, batch: Batch, running_balances: DataFrame) -> None:
        batch.publish(BALANCE_CHANGELOG, to_records(running_balances))

    def steps(self) -> DataFrame:
        """Return every published state with the position of its transaction."""
        changelog = from_records(
            self.output.read(self.spark, BALANCE_CHANGELOG), *POSITION_COLUMNS
        )
        return balances.in_64_bits(changelog).drop("msg_value")


class BalanceAlerts(_RunningBalanceBase):
    """Publishes an alert whenever a balance drops below zero or recovers."""

    job = "balance_alerts"
    output_logs = (ALERTS_LOG,)

    def _publish(self, batch: Batch, running_balances: DataFrame) -> None:
        column_mapping = {"customer": "msg_key", "alert": "msg_value"}
        batch.publish(
            ALERTS_LOG,
            balances.alerts(running_balances).withColumnsRenamed(column_mapping),
        )

    def alerts(self) -> DataFrame:
        """Return every published alert with the position of its transaction."""
        published = self.output.read(self.spark, ALERTS_LOG)
        renamed = published.withColumnsRenamed(
            {"msg_key": "customer", "msg_value": "alert"}
        )
        return balances.in_64_bits(renamed).select(
            *POSITION_COLUMNS, "customer", "alert", "balance"
        )


def transaction_stream(records: DataFrame, *columns: str) -> DataFrame:
    """Return a stream of valid, deduplicated transactions: ``customer``, ``amount``, `columns`."""
    parsed = parse_transactions(records).filter(is_ok())
    return deduplicate_records(parsed, "customer", "amount", *columns)


def to_records(states: DataFrame) -> DataFrame:
    """Add the message key and JSON value used to publish each customer's state."""
    return states.withColumns(
        {"msg_key": F.col("customer"), "msg_value": balances.state_to_json()}
    )


def from_records(records: DataFrame, *columns: str) -> DataFrame:
    """Deserialize published records into `columns`, the customer, state fields and raw JSON."""
    state = balances.state_from_json(F.col("msg_value"))
    return records.select(
        *columns, F.col("msg_key").alias("customer"), *state, "msg_value"
    )


def merge_transactions(commit: Commit, transactions: DataFrame) -> DataFrame:
    """Merge deduplicated transactions into the `BALANCES` table and return the changes."""
    return commit.merge(
        BALANCES, balances.balances(transactions), balances.add_balances
    )


def add_records(commit: Commit, log: DataFrame) -> DataFrame:
    """Parse new records and merge their transactions. Used as a `catch_up` step."""
    return merge_transactions(
        commit, get_unique_transactions(log, "amount", "txn_time")
    )


def restore_balances(store: Store, published: DataFrame, offsets: Offsets) -> DataFrame:
    """Rebuild `BALANCES` from each customer's latest published state, which reflects `offsets`."""
    with store.commit() as commit:
        save_offsets(commit, offsets)
        return commit.replace(BALANCES, from_records(published))
