"""Test every plan that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logtally.plans import (
    bank,
    bank_sql,
    chains,
    chains_sql,
    colors,
    colors_sql,
    customers,
    customers_sql,
    operations,
    operations_sql,
    profiles,
    profiles_sql,
    purchases,
    purchases_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

BATCH_SQL = {
    words.word_count: words_sql.WORD_TOTALS,
    words.map_values_lower: words_sql.LOWERCASE_LINES,
    words.flat_map_words: words_sql.RAW_WORDS,
    words.word_rekey: words_sql.WORD_LOG,
    words.word_count_changelog: words_sql.RUNNING_WORD_COUNTS,
    words.word_count_coalesced: words_sql.HOURLY_WORD_TOTALS,
    words.word_count_catch_up: words_sql.MERGED_WORD_TOTALS,
    words.word_count_documents: words_sql.DOCUMENT_WORD_TOTALS,
    words.word_top: words_sql.TOP_WORDS,
    words.word_trends_daily: words_sql.DAILY_TRENDING_WORDS,
    colors.fav_filter_valid: colors_sql.STATEMENTS,
    colors.fav_filter_allowed: colors_sql.ALLOWED_STATEMENTS,
    colors.fav_user_color_log: colors_sql.VOTE_LOG,
    colors.fav_vote_rejects: colors_sql.VOTE_REJECTS,
    colors.fav_user_table: colors_sql.FAVORITES,
    colors.fav_color_count: colors_sql.COLOR_COUNTS,
    colors.fav_color_changelog: colors_sql.COLOR_COUNT_CHANGELOG,
    colors.fav_color_catch_up: colors_sql.MERGED_COLOR_COUNTS,
    colors.fav_color_daily: colors_sql.DAILY_COLOR_COUNTS,
    colors.fav_color_transitions: colors_sql.COLOR_TRANSITIONS,
    colors.fav_color_projection: colors_sql.PROJECTED_COLOR_SHARES,
    bank.txn_parse: bank_sql.PARSED_TRANSACTIONS,
    bank.bank_balance: bank_sql.BALANCES,
    bank.bank_balance_json: bank_sql.BALANCE_RECORDS,
    bank.bank_balance_changelog: bank_sql.RUNNING_BALANCES,
    bank.bank_balance_catch_up: bank_sql.MERGED_BALANCES,
    bank.txn_repair_replay: bank_sql.REPAIRED_BALANCES,
    bank.bank_balance_no_overdraft: bank_sql.BALANCES_WITHOUT_OVERDRAFT,
    bank.bank_daily_statement: bank_sql.DAILY_STATEMENTS,
    bank.bank_balance_overflow_audit: bank_sql.OVERFLOWING_BALANCES,
    bank.txn_amount_outliers: bank_sql.AMOUNT_OUTLIERS,
    bank.txn_resends: bank_sql.RESENT_TRANSACTIONS,
    bank.txn_late_report: bank_sql.LATE_TRANSACTIONS,
    bank.txn_amount_quantiles: bank_sql.DAILY_AMOUNT_QUANTILES,
    bank.balance_forecast: bank_sql.BALANCE_FORECASTS,
    profiles.latest_by_key: profiles_sql.USER_TABLE,
    profiles.user_table_lookup_job: profiles_sql.BUYER_PROFILES_BEFORE_AND_AFTER,
    profiles.user_lookup: profiles_sql.USER_LOOKUPS,
    profiles.profile_changelog: profiles_sql.PROFILE_CHANGES,
    profiles.profile_history: profiles_sql.PROFILE_VERSIONS,
    profiles.profile_log_compaction: profiles_sql.COMPACTED_LOG,
    purchases.enrich_inner: purchases_sql.INNER_ENRICHED,
    purchases.enrich_left: purchases_sql.LEFT_ENRICHED,
    purchases.enrich_by_value_key: purchases_sql.ENRICHED_GIFTS,
    purchases.enrich_as_of: purchases_sql.ENRICHED_AS_OF,
    purchases.enrich_backfill: purchases_sql.BACKFILLED_PURCHASES,
    purchases.enrich_unmatched: purchases_sql.UNMATCHED_BUYERS,
    purchases.city_top_products: purchases_sql.TOP_PRODUCTS_BY_CITY,
    purchases.purchase_balance_as_of: purchases_sql.BALANCE_AT_PURCHASE,
    customers.customer_overview: customers_sql.CUSTOMER_OVERVIEW,
    customers.gift_circles: customers_sql.GIFT_CIRCLES,
    operations.topic_health: operations_sql.PARTITION_HEALTH,
    operations.topic_hot_keys: operations_sql.HOT_KEYS,
    operations.consumer_lag: operations_sql.PENDING_RECORDS,
}
STREAMING_SQL = {
    words.word_count_job: words_sql.PUBLISHED_WORD_TOTALS,
    words.word_count_changelog_stream: words_sql.RUNNING_WORD_COUNTS,
    words.word_count_lookup: words_sql.WORD_LOOKUPS,
    colors.fav_color_job: colors_sql.COLOR_COUNTS,
    colors.fav_color_reset_replay: colors_sql.COUNTS_WITH_MORE_COLORS,
    colors.fav_color_changelog_stream: colors_sql.COLOR_COUNT_CHANGELOG,
    colors.fav_color_lookup: colors_sql.COLOR_LOOKUPS,
    bank.bank_balance_job: bank_sql.PUBLISHED_BALANCES,
    bank.bank_balance_lookup: bank_sql.BALANCE_LOOKUPS,
    bank.bank_balance_changelog_stream: bank_sql.RUNNING_BALANCES,
    bank.balance_alerts_stream: bank_sql.BALANCE_ALERTS,
    profiles.profile_upsert_stream: profiles_sql.USERS_WITH_UPDATE_TIME,
    profiles.users_per_city_stream: profiles_sql.CITY_COUNTS,
    purchases.enrich_purchases_job: purchases_sql.BOTH_ENRICHED_OUTPUTS,
    purchases.enrich_refresh_stream: purchases_sql.ENRICHED_BY_PHASE,
    customers.balance_by_color_stream: customers_sql.BALANCES_BY_COLOR,
    customers.txn_tier_hourly_stream: customers_sql.HOURLY_TIER_TOTALS,
    chains.fav_color_chain_job: chains_sql.USERS_OF_VOTE_TOPIC,
    chains.app_takeover_job: chains_sql.BALANCES_BY_INSTANCE,
    operations.all_jobs_run: operations_sql.JOB_ACCOUNTS,
}
REFERENCE_SQL = STREAMING_SQL | BATCH_SQL

# Plans that take a different code path for hot keys or tables too large to broadcast.
SPLITTING_PLANS = [
    words.word_count_changelog,
    words.word_count_changelog_stream,
    colors.fav_color_changelog,
    colors.fav_color_changelog_stream,
    bank.bank_balance_changelog,
    bank.bank_balance_changelog_stream,
    bank.bank_balance_no_overdraft,
    bank.bank_balance_overflow_audit,
    bank.txn_amount_outliers,
    bank.txn_amount_quantiles,
    bank.txn_late_report,
    bank.txn_resends,
    profiles.profile_changelog,
    profiles.profile_history,
    purchases.enrich_purchases_job,
    purchases.enrich_left,
    purchases.enrich_by_value_key,
    purchases.enrich_backfill,
    purchases.city_top_products,
    purchases.purchase_balance_as_of,
    customers.gift_circles,
    operations.topic_health,
    operations.topic_hot_keys,
    operations.consumer_lag,
]

CASES = [
    *((plan, setup) for plan in REFERENCE_SQL for setup in ("usual", "odd", "empty")),
    *((plan, "split") for plan in SPLITTING_PLANS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tight_spark, usual_archive, odd_archive, empty_archive):
    """Run the selected cases concurrently, since each uses only one core on inputs this small."""
    setups = {
        "usual": (spark, usual_archive),
        "odd": (spark, odd_archive),
        "empty": (spark, empty_archive),
        "split": (tight_spark, odd_archive),
    }

    def compare(plan, setup):
        session, archive = setups[setup]
        assert_matches_sql(plan(session, archive), REFERENCE_SQL[plan], archive)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params["case"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_plan_matches_reference_sql(comparisons, case):
    comparisons[case].result()
