"""Tests that evaluate the ML models against held-out votes and single-feature baseline splits."""

import math
from collections import defaultdict

import numpy as np
import pytest

from logtally.domain.colors import ALLOWED_COLORS
from logtally.domain.segments import FEATURES, SegmentModel
from logtally.plans import colors, customers, inputs_sql
from logtally.sources.records import create_small_df
from tests.support import (
    assert_matches_sql,
    connect,
    record,
    collect_sorted_rows,
    write_rows,
)

VOTE_HISTORIES_SQL = f"""
WITH {inputs_sql.VOTES}
SELECT user_name, list(color ORDER BY log_offset, partition_no) FROM votes GROUP BY user_name
"""
CUSTOMER_FEATURES_SQL = f"""
WITH {inputs_sql.TRANSACTIONS}
SELECT customer, ln(count(*)) AS activity, avg((amount < 0)::INT) AS debit_share,
       avg(ln(1 + abs(amount))) AS amount_size
FROM txns GROUP BY customer
"""


def read_vote_histories(archive) -> dict[str, list[str]]:
    with connect(archive) as connection:
        return dict(connection.sql(VOTE_HISTORIES_SQL).fetchall())


def test_next_color_model_beats_smoothed_baseline_on_held_out_votes(spark, any_archive):
    histories = {
        user: history
        for user, history in read_vote_histories(any_archive).items()
        if len(history) > 1
    }
    rows = collect_sorted_rows(colors.next_color_model(spark, any_archive))
    assert [row[:2] for row in rows] == sorted(
        (user, history[-1]) for user, history in histories.items()
    )

    loss = baseline_loss = 0.0
    for user, actual, *probabilities in rows:
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        training_votes = histories[user][:-1]
        loss -= math.log(probabilities[ALLOWED_COLORS.index(actual)])
        baseline_loss -= math.log(
            (training_votes.count(actual) + 1) / (len(training_votes) + 3)
        )
    # With fewer than 300 users, sampling noise dominates the comparison.
    assert len(rows) < 300 or loss < baseline_loss


def test_held_out_votes_do_not_leak_into_model(either_spark, odd_archive, tmp_path):
    def get_predictions(held_out_color: str):
        histories = sorted(read_vote_histories(odd_archive).items())
        votes = [
            f"{user},{color}"
            for user, history in histories
            for color in (*history, held_out_color)
        ]
        records = [record(offset, vote) for offset, vote in enumerate(votes)]
        write_rows(tmp_path / held_out_color / "color_votes.parquet", records * 2)
        predictions_df = colors.next_color_model(
            either_spark, str(tmp_path / held_out_color)
        )
        return collect_sorted_rows(predictions_df.drop("actual_color"))

    assert get_predictions("red") == get_predictions("blue") != []


def test_segments_converge_and_match_or_beat_single_feature_splits(spark, any_archive):
    segments_df = customers.customer_segments(spark, any_archive)
    assert_matches_sql(
        segments_df.drop("segment_no"), CUSTOMER_FEATURES_SQL, any_archive
    )
    rows = collect_sorted_rows(segments_df)
    assert {row[-1] for row in rows} <= {0, 1, 2, 3}
    if not rows:
        return
    points, labels = np.array([row[1:-1] for row in rows]), np.array(
        [row[-1] for row in rows]
    )
    points /= points.std(axis=0)

    def compute_inertia(clusters) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    unique_labels = np.unique(labels)
    segments = [points[labels == label] for label in unique_labels]
    distances = [
        ((points - segment.mean(axis=0)) ** 2).sum(axis=1) for segment in segments
    ]
    assert (unique_labels[np.argmin(distances, axis=0)] == labels).mean() >= 0.95
    for feature in points.T:
        assert compute_inertia(segments) <= compute_inertia(
            np.array_split(points[feature.argsort(kind="stable")], 4)
        )


def test_saved_segment_model_assigns_new_customers(spark, tmp_path):
    def create_features_df(**activity_by_customer):
        rows = [
            {"customer": name, **dict.fromkeys(FEATURES, 0.1), "activity": value}
            for name, value in activity_by_customer.items()
        ]
        return create_small_df(
            spark, rows, "customer string, " + " double, ".join(FEATURES) + " double"
        )

    training_df = create_features_df(a=1.0, b=1.2, c=9.0, d=9.1)
    SegmentModel.fit(training_df, k=2).save(spark, str(tmp_path))
    all_customers_df = training_df.unionByName(create_features_df(low=0.0, high=20.0))
    customers_by_segment = defaultdict(list)
    for name, *_, segment in collect_sorted_rows(
        SegmentModel.load(spark, str(tmp_path)).assign(all_customers_df)
    ):
        customers_by_segment[segment].append(name)
    assert sorted(customers_by_segment.values()) == [
        ["a", "b", "low"],
        ["c", "d", "high"],
    ]
