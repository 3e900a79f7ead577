"""Tests that compare the approximate plans with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from logtally.plans import customers, words
from tests.support import read_records, collect_sorted_rows


def words_of(line: str | None) -> list[str]:
    if line is None or (line and not line.strip(" ")):
        return []
    return line.lower().rstrip(" ").split(" ")


def assert_close(rows: list[tuple], exact_counts: dict) -> None:
    assert [day for day, *_ in rows] == sorted(exact_counts)
    for day, *estimates in rows:
        assert estimates == pytest.approx(exact_counts[day], rel=0.05, abs=2)


def test_vocabulary_growth(spark, any_archive):
    words_by_day = defaultdict(set)
    for row in read_records(any_archive, "text_lines"):
        for word in words_of(row["msg_value"]):
            words_by_day[row["msg_ts"].date()].add(word)
    exact_counts = {
        day: [
            len(daily_words),
            len(set().union(*(words_by_day[d] for d in words_by_day if d <= day))),
        ]
        for day, daily_words in words_by_day.items()
    }
    assert_close(
        collect_sorted_rows(words.vocabulary_growth_approx(spark, any_archive)),
        exact_counts,
    )


def test_active_users(spark, any_archive):
    users_by_day = defaultdict(set)
    for topic in ("bank_transactions", "user_purchases"):
        for row in read_records(any_archive, topic):
            if row["msg_key"] is not None:
                users_by_day[row["msg_ts"].date()].add(row["msg_key"])
    exact_counts = {
        day: [
            len(daily_users),
            len(
                set().union(
                    *(users_by_day.get(day - timedelta(n), ()) for n in range(7))
                )
            ),
        ]
        for day, daily_users in users_by_day.items()
    }
    assert_close(
        collect_sorted_rows(customers.active_users_approx(spark, any_archive)),
        exact_counts,
    )


def test_word_heavy_hitters(spark, any_archive):
    records = read_records(any_archive, "text_lines")
    exact_counts = Counter(
        word for row in records for word in words_of(row["msg_value"])
    )
    total = exact_counts.total()
    heavy_hitters = collect_sorted_rows(
        words.word_heavy_hitters_stream(spark, any_archive)
    )
    assert {row[0] for row in heavy_hitters} >= {
        word for word in exact_counts if exact_counts[word] >= 0.002 * total
    }
    for word, estimate, total_words in heavy_hitters:
        assert total_words == total
        assert exact_counts[word] >= 0.001 * total
        assert 0 <= exact_counts[word] - estimate <= 0.001 * total
