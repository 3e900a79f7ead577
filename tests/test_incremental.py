"""Tests that incremental batch jobs apply each record exactly once across reruns."""

import pytest
from pyspark.sql import functions as F

from logtally.domain import enrichment, profiles
from logtally.jobs import (
    balance_keeper,
    color_counter,
    purchase_enricher,
    transaction_intake,
)
from logtally.jobs.catch_up import OFFSETS, catch_up
from logtally.jobs.word_counter import TOTALS, add_lines
from logtally.sources.store import Store
from tests.support import (
    create_records_df,
    make_transaction_payload,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_catch_up_is_incremental_and_idempotent(spark, store):
    records = [
        record(0, "a b"),
        record(7, "a"),
        record(7, "a"),
        record(2, "c", partition=1),
    ]
    log_df = create_records_df(spark, records)
    assert catch_up(store, log_df, add_lines, until={0: 5, 9: 100})
    assert collect_sorted_rows(store.read(TOTALS)) == [("a", 1), ("b", 1)]
    assert catch_up(store, log_df, add_lines)
    assert not catch_up(store, log_df, add_lines)
    assert not catch_up(store, log_df, add_lines, until={0: 1})
    assert store.version == 1
    assert collect_sorted_rows(store.read(TOTALS)) == [("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(store.read(OFFSETS)) == [(0, 8), (1, 3), (9, 100)]


def test_failed_catch_up_commits_neither_tables_nor_offsets(spark, store):
    log_df = create_records_df(spark, [record(0, "a")])

    def add_and_fail(commit, records_df):
        add_lines(commit, records_df)
        raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost"):
        catch_up(store, log_df, add_and_fail)
    assert catch_up(store, log_df, add_lines)
    assert collect_sorted_rows(store.read(TOTALS)) == [("a", 1)]


def test_out_of_order_vote_does_not_overwrite_latest_vote(spark, store):
    initial_records = [record(9, "ada,red"), record(8, "bo,red")]
    new_records = [record(1, "ada,green", partition=1), record(10, "bo,blue")]
    for records in (initial_records, initial_records + new_records):
        catch_up(store, create_records_df(spark, records), color_counter.add_statements)
    assert collect_sorted_rows(store.read(color_counter.COUNTS)) == [
        ("blue", 1),
        ("green", 0),
        ("red", 1),
    ]


def test_replay_merges_repaired_records_once_and_keeps_invalid_records_quarantined(
    spark, store
):
    payloads = [
        make_transaction_payload(1),
        make_transaction_payload(10, "2024-03-05T00:00:00"),
        make_transaction_payload(100, "yesterday"),
        "{",
    ]
    log_df = create_records_df(
        spark,
        (record(offset, payload, "ada") for offset, payload in enumerate(payloads)),
    )
    catch_up(store, log_df, transaction_intake.book_records)
    assert transaction_intake.replay_quarantine(store)
    assert not transaction_intake.replay_quarantine(store)
    assert collect_sorted_rows(
        store.read(balance_keeper.BALANCES), "n_txns", "balance"
    ) == [(2, 11)]
    statuses = collect_sorted_rows(
        transaction_intake.read_record_statuses(store), "log_offset", "status"
    )
    assert statuses == [(0, "ok"), (1, "ok"), (2, "bad_time"), (3, "bad_json")]


def test_backfill_updates_only_missing_profiles_and_is_idempotent(spark, store):
    user_names = ("early", "late", "never")
    purchases_df = enrichment.purchases(
        create_records_df(spark, (record(i, "p", user_names[i]) for i in range(3)))
    )
    profile_at_purchase = F.when(F.col("user_name") == "early", "then")
    purchase_enricher.write_enriched(
        store, purchases_df.withColumn("profile", profile_at_purchase)
    )

    users_df = profiles.build_user_table(
        create_records_df(spark, (record(i, "now", user_names[i]) for i in range(2)))
    )
    assert purchase_enricher.backfill(store, users_df)
    assert not purchase_enricher.backfill(store, users_df)
    assert collect_sorted_rows(
        purchase_enricher.read_enriched(store), "fill_state", "enriched"
    ) == [
        ("backfilled", "Purchase=p,UserInfo=now"),
        ("matched", "Purchase=p,UserInfo=then"),
        ("missing", "Purchase=p,UserInfo=null"),
    ]
