"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest

from logtally.jobs.catch_up import filter_pending
from logtally.plans import bank, colors, operations, profiles, purchases, words
from logtally.sources.records import read_archive


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (words.word_rekey, 0),
        (profiles.latest_by_key, 1),
        (words.word_count_changelog, 2),
        (colors.fav_color_count, 2),
        (bank.bank_balance_json, 2),
        (bank.bank_balance_changelog, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_number_of_shuffles(spark, odd_archive, explain, plan, shuffles):
    assert explain(plan(spark, odd_archive)).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "plan",
    [
        words.word_count_changelog,
        bank.bank_balance_changelog,
        bank.txn_resends,
        purchases.enrich_left,
        purchases.enrich_as_of,
        purchases.purchase_balance_as_of,
        operations.consumer_lag,
    ],
    ids=lambda plan: plan.__name__,
)
def test_hot_key_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    tight_spark, odd_archive, explain, plan
):
    physical_plan = explain(plan(tight_spark, odd_archive))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", physical_plan
    )


def test_color_count_reads_only_value_and_position_columns(spark, odd_archive, explain):
    physical_plan = explain(colors.fav_color_count(spark, odd_archive), "formatted")
    assert (
        "ReadSchema: struct<msg_value:string,partition_no:int,log_offset:bigint>"
        in physical_plan
    )


def test_lookup_and_catch_up_filters_are_pushed_down(spark, odd_archive, explain):
    lookup_plan = explain(profiles.user_lookup(spark, odd_archive), "formatted")
    assert re.search(r"PushedFilters: .*In\(user_name", lookup_plan)
    pending_plan = explain(
        filter_pending(read_archive(spark, odd_archive, words.LINES), {0: 7, 1: 9}),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(log_offset,7\)", pending_plan
    )


def test_payloads_are_parsed_once(spark, odd_archive, explain):
    assert explain(bank.bank_balance_json(spark, odd_archive)).count("from_json(") == 1
    assert explain(words.word_count_documents(spark, odd_archive)).count("split(") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, odd_archive, explain):
    physical_plan = explain(words.word_trends_daily(spark, odd_archive))
    assert re.search(r"WindowGroupLimit .* Partial", physical_plan)
