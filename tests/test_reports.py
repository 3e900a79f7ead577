"""Test reports against hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from logtally.plans import bank, colors, operations, profiles, purchases
from logtally.sources.records import COMMITS_SCHEMA
from tests.support import (
    START,
    make_transaction_payload,
    record,
    collect_sorted_rows,
    write_rows,
)


def day(offset_days: float):
    return START + timedelta(days=offset_days)


@pytest.fixture
def archive(tmp_path):
    """Return a function that writes the given logs to an archive, leaving the others empty."""

    def write_archive(**logs):
        for name in operations.ALL_LOGS:
            write_rows(tmp_path / f"{name}.parquet", logs.get(name, []))
        return str(tmp_path)

    return write_archive


LINES = [
    record(3, "a", time=day(2)),
    record(3, "a", time=day(2)),
    record(4, None, "feed", time=day(1)),
    record(9, "", time=day(3)),
    record(7, "b", partition=1, time=day(0)),
]


def test_topic_health_counts_duplicates_gaps_nulls_and_out_of_order_records(
    spark, archive
):
    assert collect_sorted_rows(
        operations.topic_health(spark, archive(text_lines=LINES))
    ) == [
        ("text_lines", 0, 4, 3, 3, 9, 1, 2, 1, 1),
        ("text_lines", 1, 1, 1, 7, 7, 0, 1, 0, 0),
    ]


def test_consumer_lag_counts_records_not_offsets(spark, archive, tmp_path):
    base_commit = {"app_id": "reader", "topic": "text_lines", "committed_at": START}
    commits = [
        base_commit | {"partition_no": partition, "next_offset": 4}
        for partition in (0, 2)
    ]
    write_rows(tmp_path / "committed_offsets.parquet", commits, COMMITS_SCHEMA)
    lag_df = operations.consumer_lag(spark, archive(text_lines=LINES))
    assert collect_sorted_rows(lag_df.drop("app_id", "topic")) == [
        (0, 4, 2, day(1)),
        (1, None, 1, day(0)),
        (2, 4, 0, None),
    ]


def test_daily_counts_use_last_vote_in_log_order_as_of_each_day(spark, archive):
    votes = [
        record(0, "ada,red", time=day(0)),
        record(1, "bo,blue", time=day(2)),
        record(2, "bo,red", time=day(0)),
        record(3, "ada,blue", time=day(2)),
    ]
    assert collect_sorted_rows(
        colors.fav_color_daily(spark, archive(color_votes=votes))
    ) == [
        (date(2024, 3, 1), "blue", 0),
        (date(2024, 3, 1), "red", 2),
        (date(2024, 3, 3), "blue", 1),
        (date(2024, 3, 3), "red", 1),
    ]


def test_projected_color_share_halves_each_step_when_half_of_voters_switch(
    spark, archive
):
    payloads = ("ada,red", "ada,blue", "bo,red", "bo,red")
    archive_dir = archive(
        color_votes=[record(i, payload) for i, payload in enumerate(payloads)]
    )
    shares = collect_sorted_rows(
        colors.fav_color_projection(spark, archive_dir).filter("color = 'red'")
    )
    assert [share for *_, share in shares] == pytest.approx(
        [0.5 ** (step + 1) for step in range(21)]
    )


def test_forecast_linearly_extrapolates_closing_balances(spark, archive):
    amounts = [
        ("ada", 0, 4),
        ("ada", 0, 6),
        ("ada", 1, 5),
        ("ada", 3, 10),
        ("bo", 0, 1),
    ]
    txns = [
        record(i, make_transaction_payload(amount), key, time=day(offset_days))
        for i, (key, offset_days, amount) in enumerate(amounts)
    ]
    assert collect_sorted_rows(
        bank.balance_forecast(spark, archive(bank_transactions=txns))
    ) == [("ada", 3, 5.0, date(2024, 3, 11), 60.0)]


def test_compaction_keeps_latest_values_and_retains_tombstones_for_one_day(
    spark, archive
):
    updates = [
        record(0, "old", "ada", time=day(0)),
        record(1, "new", "ada", time=day(0)),
        record(2, None, "bo", time=day(3.9)),
        record(3, None, "cy", time=day(4)),
        record(4, "no key", time=day(5)),
    ]
    compacted_df = profiles.profile_log_compaction(
        spark, archive(user_profiles=updates)
    )
    assert collect_sorted_rows(compacted_df, "msg_key", "msg_value") == [
        ("ada", "new"),
        ("cy", None),
    ]


HUGE = 9 * 10**18


@pytest.fixture
def huge_amounts(archive):
    """Build an archive where a balance overflows int64 on day 2 and is back in range on day 3."""
    txns = [
        record(
            i,
            make_transaction_payload(amount, f"2024-03-0{i + 1}T00:00:00Z"),
            "ada",
            time=day(i),
        )
        for i, amount in enumerate([HUGE, HUGE, -HUGE])
    ]
    min_int64_txn = record(3, make_transaction_payload(-(2**63)), "bo")
    purchase_records = [
        record(i, "product=tea", "ada", time=day(i + 0.5)) for i in range(3)
    ]
    return archive(
        bank_transactions=[*txns, min_int64_txn], user_purchases=purchase_records
    )


def test_daily_statement_nulls_only_values_that_overflow_int64(spark, huge_amounts):
    assert collect_sorted_rows(bank.bank_daily_statement(spark, huge_amounts)) == [
        ("ada", date(2024, 3, 1), 1, 0, HUGE, 0, HUGE),
        ("ada", date(2024, 3, 2), 1, HUGE, HUGE, 0, None),
        ("ada", date(2024, 3, 3), 1, None, 0, HUGE, HUGE),
        ("bo", date(2024, 3, 1), 1, 0, 0, None, -(2**63)),
    ]


def test_overflow_audit_handles_sums_beyond_int64(spark, huge_amounts):
    assert collect_sorted_rows(
        bank.bank_balance_overflow_audit(spark, huge_amounts)
    ) == [
        ("ada", 0, 0, 3, HUGE, (HUGE + 2**31) % 2**32 - 2**31),
        ("bo", 0, 3, 1, -(2**63), 0),
    ]


def test_forecast_handles_balances_beyond_int64(spark, huge_amounts):
    assert collect_sorted_rows(bank.balance_forecast(spark, huge_amounts)) == [
        ("ada", 3, 0.0, date(2024, 3, 10), pytest.approx(4 * HUGE / 3))
    ]


def test_purchase_balance_is_null_only_while_outside_int64_range(spark, huge_amounts):
    enriched_df = purchases.purchase_balance_as_of(spark, huge_amounts)
    assert collect_sorted_rows(enriched_df, "log_offset", "balance") == [
        (0, HUGE),
        (1, None),
        (2, HUGE),
    ]
