import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.llm import queries
from logtally.llm.mixing import measure_documents, apply_mix, plan_mix, with_copies
from logtally.operators.sizing import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_copies(rows, target):
    """Return copies per draw: full passes, then extras in draw order while they approach the target."""
    sizes = Counter()
    for row in rows:
        sizes[row.draw] += row.size
    full_passes, remaining = divmod(round(target), sizes.total())
    copies = {}
    for draw in sorted(+sizes):
        copies[draw] = full_passes + (2 * remaining >= sizes[draw])
        remaining -= sizes[draw]
    return copies


def test_threshold_sampling_matches_sorting_and_is_nested_across_budgets(either_spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 12_000
        + ["mid"] * 2000
        + [None] * 500
        + ["tiny"] * 3
        + ["unweighted"] * 9
    )
    rows = [(n, "w " * rng.randrange(30), source) for n, source in enumerate(sources)]
    measured_df = materialize(
        measure_documents(table(either_spark, DOCUMENTS_SCHEMA, rows))
    )
    weights = [
        ("hot", 1.0),
        ("mid", 1.0),
        ("mid", 1.0),
        (None, 1.0),
        ("tiny", 5.0),
        ("gone", 9.0),
    ]
    budgets = [20_000, 200_000]
    plan = plan_mix(measured_df, table(either_spark, WEIGHTS_SCHEMA, weights), budgets)
    result_rows = with_copies(measured_df, plan).filter("size > 0").collect()

    source_sizes = dict(plan["source", "source_size"].collect())
    small_remainder, large_remainder = (
        budget - 3 * source_sizes["tiny"] for budget in budgets
    )
    common_targets = {"tiny": 3 * source_sizes["tiny"], "unweighted": 0}
    capped_targets = {"mid": 3 * source_sizes["mid"], None: 3 * source_sizes[None]}
    targets = {
        20_000: common_targets
        | {
            "hot": small_remainder / 4,
            "mid": small_remainder / 2,
            None: small_remainder / 4,
        },
        200_000: common_targets
        | capped_targets
        | {"hot": large_remainder - sum(capped_targets.values())},
    }
    for budget in budgets:
        for source, target in targets[budget].items():
            source_rows = [
                row
                for row in result_rows
                if (row.budget, row.source) == (budget, source)
            ]
            assert source_rows[0].target == pytest.approx(target)
            assert {
                row.draw: row.copies for row in source_rows
            } == compute_expected_copies(source_rows, target + 1e-6)
    small_copies, large_copies = (
        {r.doc_id: r.copies for r in result_rows if r.budget == b} for b in budgets
    )
    assert all(
        small_copies[doc_id] <= large_copies[doc_id] <= 3 for doc_id in small_copies
    )


def test_mix_upsamples_rows_and_preserves_columns(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCUMENTS] + [
        (1, None, "no words")
    ]
    docs = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    weights = table(
        spark, WEIGHTS_SCHEMA, [("odd", 1.0), ("no words", 1.0), ("odd", None)]
    )
    mixed_df = apply_mix(
        docs, plan_mix(materialize(measure_documents(docs)), weights, [10**9]), 10**9
    )
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df["doc_id", "text"].collect()) == Counter(
        EDGE_CASE_DOCUMENTS * 3
    )
    assert "Python" not in mixed_df._jdf.queryExecution().toString()


def test_empty_corpus_returns_empty_mix(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [])
    assert apply_mix(
        docs, *queries.plan_rotating_mix(materialize(measure_documents(docs)))
    ).isEmpty()


def test_sample_sources_get_round_robin_weights(spark, usual_archive):
    grouped = queries.source_mix(spark, usual_archive).groupBy("source", "target")
    source_stats = sorted(
        grouped.agg(F.sum("size"), F.sum("taken"), F.max("size")).collect()
    )
    weights = [rank % 3 + 1 for rank in range(len(source_stats))]
    total_words = sum(size for _, _, size, _, _ in source_stats)
    for weight, (_, target, _, sampled_size, max_doc_size) in zip(
        weights, source_stats
    ):
        assert target == pytest.approx(total_words * weight / sum(weights))
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1
