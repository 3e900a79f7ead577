"""Check streaming plans by brute force where SQL cannot express the expected result."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from logtally.jobs.user_table import read_current_users
from logtally.plans import bank, chains, chains_sql, operations, profiles, purchases
from logtally.streaming.replay import run_side_by_side
from tests.support import (
    assert_matches_sql,
    read_records,
    collect_sorted_rows,
    write_rows,
)


def test_ingest_decodes_and_writes_each_record_exactly_once(spark, any_archive):
    expected = []
    for row in read_records(any_archive, "wire_records"):
        raw = row["msg_key"], row["msg_value"]
        decoded = [
            None if data is None else data.decode("utf-8", "replace") for data in raw
        ]
        has_invalid_utf8 = any(
            data is not None and text.encode() != data
            for data, text in zip(raw, decoded)
        )
        metadata = row["topic"], row["partition_no"], row["log_offset"], row["msg_ts"]
        expected.append((*metadata, *decoded, has_invalid_utf8))
    assert collect_sorted_rows(
        operations.topic_ingest_job(spark, any_archive)
    ) == sorted(expected)


def test_live_enrichment_uses_reported_table_version(spark, odd_archive, monkeypatch):
    enrichers = []

    def run_and_capture(*args, **kwargs):
        enrichers.append(run_side_by_side(*args, **kwargs))
        return enrichers[0]

    monkeypatch.setattr(purchases, "run_side_by_side", run_and_capture)
    purchase_payloads = {
        (row["partition_no"], row["log_offset"], row["msg_key"]): row["msg_value"]
        for row in read_records(odd_archive, "user_purchases")
        if row["msg_key"] is not None and row["msg_value"] is not None
    }
    rows = collect_sorted_rows(purchases.enrich_live_stream(spark, odd_archive))
    assert [row[:3] for row in rows] == sorted(purchase_payloads)

    store = enrichers[0].store("users")
    profiles_by_version = {
        version: dict(
            collect_sorted_rows(
                read_current_users(store.snapshot(version)), "user_name", "profile"
            )
        )
        for version in range(-1, store.version + 1)
    }
    latest_profiles = dict(
        collect_sorted_rows(
            profiles.latest_by_key(spark, odd_archive), "user_name", "profile"
        )
    )
    assert profiles_by_version[store.version] == latest_profiles and store.version >= 2
    for partition, offset, user, version, enriched in rows:
        profile = profiles_by_version[version].get(user, "null")
        assert (
            enriched
            == f"Purchase={purchase_payloads[partition, offset, user]},UserInfo={profile}"
        )


def test_chained_job_outputs_match_reference_sql_over_ingested_topics(
    spark, any_archive, tmp_path
):
    def decode_record(row):
        raw_fields = {
            name: row[name]
            for name in ("msg_key", "msg_value")
            if row[name] is not None
        }
        return row | {
            name: data.decode("utf-8", "replace") for name, data in raw_fields.items()
        }

    wire_records = read_records(any_archive, "wire_records")
    for log in operations.ALL_LOGS:
        topic_records = [
            decode_record(row) for row in wire_records if row["topic"] == f"edge.{log}"
        ]
        write_rows(tmp_path / f"{log}.parquet", topic_records)
    result_df = chains.topic_chain_job(spark, any_archive)
    assert_matches_sql(result_df, chains_sql.COLLECTED_OUTPUTS, tmp_path)


@pytest.mark.parametrize("archive", ["odd_archive", "empty_archive"])
def test_produced_and_archived_records_are_counted_exactly_once(
    request, spark, archive
):
    archive_dir = request.getfixturevalue(archive)
    count = pq.read_table(f"{archive_dir}/bank_transactions.parquet").num_rows
    customers_per_run = (bank.GENERATED_CUSTOMERS, chains.FLOW_CUSTOMERS)
    result_df = chains.txn_produce_consume_job(spark, archive_dir)
    assert dict(
        collect_sorted_rows(
            result_df.filter("n_produced > 0"), "customer", "n_produced"
        )
    ) == Counter(
        customers[i % 3] for customers in customers_per_run for i in range(count)
    )
    archived_df = result_df.selectExpr(
        "customer", "n_txns - n_produced AS n", "archived_balance"
    )
    assert collect_sorted_rows(
        archived_df.filter("n != 0 OR archived_balance != 0")
    ) == collect_sorted_rows(
        bank.bank_balance(spark, archive_dir), "customer", "n_txns", "balance"
    )


def test_progress_report_accounts_for_every_input_row(spark, odd_archive):
    report_df = operations.job_progress_report(spark, odd_archive)
    input_counts = Counter()
    for job, query_name, input_rows in collect_sorted_rows(
        report_df, "job", "query_name", "input_rows"
    ):
        input_counts[job, query_name] += input_rows
    log_by_query = {
        ("word_counter", "totals"): "text_lines",
        ("color_counter", "counts"): "color_votes",
        ("balance_keeper", "balances"): "bank_transactions",
        ("balance_keeper", "quarantine"): "bank_transactions",
        ("purchase_enricher", "users"): "user_profiles",
        ("purchase_enricher", "purchases"): "user_purchases",
    }
    assert input_counts == {
        query: pq.read_table(f"{odd_archive}/{log}.parquet").num_rows
        for query, log in log_by_query.items()
    }
