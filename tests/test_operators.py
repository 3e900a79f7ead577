"""Test operators against brute-force results, with and without hot-key splitting."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logtally.domain import words
from logtally.operators import hot_keys, keyed
from logtally.operators.as_of import fold_as_of
from logtally.operators.components import connected_components
from logtally.operators.guarded_sum import guarded_sum
from logtally.operators.hot_keys import CHUNK, split_hot_keys
from logtally.operators.lookup import lookup_join, prefilter_by_keys, point_lookup
from logtally.operators.ranking import exact_quantiles, top_per_group
from logtally.operators.scan import (
    max_before,
    running_count,
    running_min,
    running_sum,
    scan,
)
from logtally.operators.sizing import (
    BROADCAST_BYTES,
    CHUNK_ROWS,
    chunk_rows,
    fits_broadcast,
    repartition_small_input,
)
from logtally.operators.sketches import shrink_counters
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS, create_small_df
from tests.support import START, create_records_df, record, collect_sorted_rows

SCHEMA = (
    "log_offset bigint, partition_no int, key string, amount bigint, time timestamp"
)


def generate_skewed_rows(
    count: int, seed: int = 0, amounts=range(-50, 50)
) -> list[dict]:
    """Generate rows in log order, about half on one hot key, with large gaps in the offsets."""
    rng = random.Random(seed)
    return [
        {
            "log_offset": i // 3 + (i // 300) * 2**40,
            "partition_no": i % 3,
            "key": (
                "hot" if rng.random() < 0.5 else rng.choice(["", "warm", f"k{i % 97}"])
            ),
            "amount": rng.choice(amounts),
            "time": START + timedelta(seconds=rng.choice([0, rng.randrange(-99, 99)])),
        }
        for i in range(count)
    ]


def create_shuffled_df(spark, rows):
    return create_small_df(spark, random.Random(0).sample(rows, len(rows)), SCHEMA)


def amounts_by_key(rows) -> dict[str, list[int]]:
    amounts = defaultdict(list)
    for row in rows:
        amounts[row["key"]].append(row["amount"])
    return amounts


@pytest.mark.parametrize("earlier", [{}, {"hot": [500, -70], "k1": [3], "gone": [1]}])
def test_scan_matches_per_key_loop(either_spark, earlier):
    rows = generate_skewed_rows(900)
    history = defaultdict(list, earlier)
    expected = []
    for row in rows:
        preceding = history[row["key"]]
        prefix = history[row["key"]] = [*preceding, row["amount"]]
        aggregates = len(prefix), sum(prefix), min(prefix), max(preceding, default=None)
        expected.append((row["log_offset"], row["partition_no"], *aggregates))

    initial_state = [
        {
            "key": key,
            "n": len(values),
            "sum": sum(values),
            "min": min(values),
            "max": max(values),
        }
        for key, values in earlier.items()
    ]
    schema = "key string, n bigint, sum bigint, min bigint, max bigint"
    scanned_df = scan(
        create_shuffled_df(either_spark, rows),
        ["key"],
        start=create_small_df(either_spark, initial_state, schema) if earlier else None,
        n=running_count(),
        sum=running_sum("amount"),
        min=running_min("amount"),
        max=max_before("amount"),
    )
    assert (
        collect_sorted_rows(scanned_df, *LOG_ORDER, "n", "sum", "min", "max")
        == expected
    )


@pytest.mark.parametrize(
    "order", [LOG_ORDER, ("time", *LOG_ORDER)], ids=["gaps", "ties"]
)
def test_hot_key_chunks_are_contiguous_and_bounded(tight_spark, order):
    chunked_df = split_hot_keys(
        create_shuffled_df(tight_spark, generate_skewed_rows(6_000)),
        ["key"],
        order,
        POSITION_COLUMNS,
    )
    chunks = [
        row[-1]
        for row in collect_sorted_rows(chunked_df.filter("key = 'hot'"), *order, CHUNK)
    ]
    assert chunks == sorted(chunks)
    assert max(Counter(chunks).values()) <= 3 * chunk_rows(tight_spark)


def test_hot_key_is_split_despite_small_file_size(spark, tmp_path):
    lines_df = create_records_df(spark, (record(i, "la " * 100) for i in range(8_000)))
    lines_df.write.parquet(str(tmp_path / "log"))
    words_df = words.extract_word_occurrences(spark.read.parquet(str(tmp_path / "log")))
    chunked_df = split_hot_keys(words_df, ["word"], words.WORD_ORDER, words.WORD_ORDER)
    sizes = [size for _, size in collect_sorted_rows(chunked_df.groupBy(CHUNK).count())]
    assert sum(sizes) == 800_000 and max(sizes) <= 2 * chunk_rows(spark)


@pytest.mark.parametrize("broadcast_entries", [10**6, 20], ids=["broadcast", "joined"])
def test_per_section_split_points_keep_chunk_sizes_bounded(
    tight_spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(hot_keys, "CHUNKS_PER_SECTION", 4)
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    df = create_shuffled_df(tight_spark, generate_skewed_rows(6_000))
    sizes = collect_sorted_rows(
        split_hot_keys(df, ["key"], LOG_ORDER, POSITION_COLUMNS)
        .groupBy("key", CHUNK)
        .count()
    )
    assert len({chunk >> 32 for _, chunk, _ in sizes}) > 5
    assert max(size for *_, size in sizes) <= 3 * chunk_rows(tight_spark)
    counts_df = scan(df, ["key"], n=running_count()).filter("key = 'hot'")
    counts = [row[-1] for row in collect_sorted_rows(counts_df, *LOG_ORDER, "n")]
    assert counts == list(range(1, len(counts) + 1))


def test_outline_argument_does_not_change_scan_result(tight_spark):
    df, other_df = (
        create_shuffled_df(tight_spark, generate_skewed_rows(n, seed=n))
        for n in (900, 500)
    )
    scans = (
        scan(df, ["key"], outline=outline_df, sum=running_sum("amount"))
        for outline_df in (None, other_df)
    )
    assert collect_sorted_rows(next(scans)) == collect_sorted_rows(next(scans))


def test_fold_as_of_aggregates_events_up_to_each_fact_time(either_spark):
    facts = generate_skewed_rows(300, seed=1)
    events = generate_skewed_rows(600, seed=2)

    def compute_expected_total(fact):
        matches = [
            e for e in events if e["key"] == fact["key"] and e["time"] <= fact["time"]
        ]
        return sum(event["amount"] for event in matches) if matches else None

    result_df = fold_as_of(
        create_shuffled_df(either_spark, facts).drop("amount"),
        create_shuffled_df(either_spark, events),
        "key",
        "time",
        total=running_sum("amount"),
    )
    expected = [
        (fact["log_offset"], fact["partition_no"], compute_expected_total(fact))
        for fact in facts
    ]
    assert collect_sorted_rows(result_df, *LOG_ORDER, "total") == expected


AMOUNTS = {
    "level": range(-50, 50),
    "rising": range(-20, 90),
    "falling": range(-9, 3),
    "never_covered": [-(10**12), *range(10)],
    "never_forgetting": range(-(10**12), 10**11),
}


@pytest.mark.parametrize("kind", AMOUNTS)
def test_guarded_sum_matches_per_key_loop(either_spark, kind):
    rows = generate_skewed_rows(900, amounts=AMOUNTS[kind])
    expected = []
    for key, amounts in amounts_by_key(rows).items():
        balance, rejected = 0, []
        for amount in amounts:
            if balance + amount < 0:
                rejected.append(amount)
            else:
                balance += amount
        expected.append(
            (key, len(amounts) - len(rejected), len(rejected), balance, sum(rejected))
        )
    assert collect_sorted_rows(
        guarded_sum(create_shuffled_df(either_spark, rows), ["key"], "amount")
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("kind", "most"), [("never_covered", 1), ("never_forgetting", 5)]
)
def test_guarded_sum_needs_few_passes_for_many_chunks(
    tight_spark, monkeypatch, kind, most
):
    pass_counter = itertools.count()
    monkeypatch.setattr("logtally.operators.guarded_sum.count", lambda: pass_counter)
    guarded_sum(
        create_shuffled_df(
            tight_spark, generate_skewed_rows(6_000, amounts=AMOUNTS[kind])
        ),
        ["key"],
        "amount",
    )
    assert next(pass_counter) <= most


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(either_spark, how):
    facts_df = create_shuffled_df(either_spark, generate_skewed_rows(900))
    entries = [
        {"key": key, "value": key.upper()} for key in ("hot", "", "k5", "unused")
    ]
    lookup_df = create_small_df(either_spark, entries, "key string, value string")
    expected = collect_sorted_rows(facts_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(lookup_join(facts_df, lookup_df, ["key"], how)) == expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    for name, value in {CHUNK_ROWS: 40, BROADCAST_BYTES: 0}.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts_df = create_shuffled_df(session, generate_skewed_rows(6_000))
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            joined_df.select(F.spark_partition_id(), "count")
        )
    )
    assert max(partition_sizes.values()) < 6_000 / 4


@pytest.mark.parametrize(
    ("copies", "shuffles"), [(2, 1), (500, 2)], ids=["usual", "flood"]
)
def test_lookup_join_deduplicates_within_join_shuffle(
    tight_spark, capsys, copies, shuffles
):
    rows = generate_skewed_rows(900)
    schema = create_shuffled_df(tight_spark, []).schema.toDDL()
    facts_df = create_small_df(tight_spark, rows + rows[:1] * copies, schema)
    lookup_df = create_small_df(
        tight_spark, [{"key": "hot", "value": "v"}], "key string, value string"
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], drop_copies=True)
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles + 1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.distinct().join(lookup_df, "key", "left")
    )


def test_fits_broadcast_uses_uncompressed_size(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "table")
    session.conf.set(BROADCAST_BYTES, 100_000)
    session.range(1_000).withColumn("text", F.lit("x" * 1_000)).coalesce(
        1
    ).write.parquet(path)
    assert not fits_broadcast(session.read.parquet(path))
    assert fits_broadcast(session.read.parquet(path).select("id"))


def test_repartition_balances_single_file_with_many_duplicates(spark, tmp_path):
    text_col = F.sha2(F.greatest("id", F.lit(40_000)).cast("string"), 256).alias("text")
    spark.range(120_000, numPartitions=1).select(text_col).write.parquet(
        str(tmp_path / "table")
    )
    repartitioned_df = repartition_small_input(
        spark.read.parquet(str(tmp_path / "table"))
    )
    partition_sizes = dict(
        collect_sorted_rows(repartitioned_df.groupBy(F.spark_partition_id()).count())
    )
    assert (
        repartitioned_df.columns == ["text"]
        and sum(partition_sizes.values()) == 120_000
    )
    assert max(partition_sizes.values()) < 1.1 * 120_000 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_prefilter_retains_all_requested_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 10_000)
    lookup_df = session.range(10_000)
    keys_df = session.range(9_990, 10_010)
    assert collect_sorted_rows(prefilter_by_keys(lookup_df, keys_df, ["id"])) == [
        (n,) for n in range(9_990, 10_000)
    ]
    session.conf.set(BROADCAST_BYTES, 8)
    assert prefilter_by_keys(lookup_df, keys_df, ["id"]).count() == 10_000


def test_point_lookup_returns_exact_match_or_null_for_each_key(spark):
    lookup_df = create_small_df(
        spark, [{"key": "a", "n": 1}, {"key": "", "n": 2}], "key string, n int"
    )
    assert collect_sorted_rows(point_lookup(lookup_df, "key", ["a", "A", ""])) == [
        ("", 2),
        ("A", None),
        ("a", 1),
    ]


def test_latest_by_key_orders_by_offset_then_partition(spark):
    rows = generate_skewed_rows(300)
    latest_df = keyed.latest_by_key(
        create_shuffled_df(spark, rows + rows[:100]), ["key"]
    )
    expected = sorted(
        (key, amounts[-1]) for key, amounts in amounts_by_key(rows).items()
    )
    assert collect_sorted_rows(latest_df, "key", "amount") == expected


def test_quantiles_are_exact_beyond_double_precision(either_spark):
    rows = generate_skewed_rows(900, amounts=range(2**62, 2**62 + 500))
    expected = [
        (
            key,
            len(amounts),
            *(
                sorted(amounts)[math.ceil(len(amounts) * decile / 10) - 1]
                for decile in (5, 9)
            ),
        )
        for key, amounts in amounts_by_key(rows).items()
    ]
    quantiles_df = exact_quantiles(
        create_shuffled_df(either_spark, rows), ["key"], "amount", p50=0.5, p90=0.9
    )
    assert collect_sorted_rows(quantiles_df) == sorted(expected)


def test_top_per_group_ranks_start_at_one(spark):
    rows = generate_skewed_rows(300)
    top_df = top_per_group(
        create_shuffled_df(spark, rows), ["key"], [F.desc("amount")], 2
    )
    assert collect_sorted_rows(top_df, "key", "place", "amount") == sorted(
        (key, rank, amount)
        for key, amounts in amounts_by_key(rows).items()
        for rank, amount in enumerate(sorted(amounts, reverse=True)[:2], 1)
    )


def test_connected_components_handles_long_chain_star_and_cycles(either_spark):
    nodes = random.Random(4).sample(range(1_000), 400)
    chain = nodes[:120]
    spokes = nodes[120:397]
    pair = nodes[397:399]
    singleton = nodes[399:]
    edges = [*zip(chain, chain[1:]), *((spokes[0], spoke) for spoke in spokes)]
    edges += [pair, pair[::-1], pair, singleton * 2]
    edges_df = create_small_df(
        either_spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    )
    expected = [
        (node, min(component))
        for component in (chain, spokes, pair, singleton)
        for node in component
    ]
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == sorted(
        expected
    )


def test_shrink_counters_stays_within_error_bound(spark):
    rows, capacity = generate_skewed_rows(900), 10
    counters_df = create_shuffled_df(spark, []).groupBy("key").count()
    for batch in (rows[:300], rows[300:600], rows[600:]):
        merged = Counter(dict(collect_sorted_rows(counters_df))) + Counter(
            row["key"] for row in batch
        )
        entries = [{"key": key, "count": count} for key, count in merged.items()]
        counters_df = create_small_df(spark, entries, "key string, count bigint")
        counters_df = shrink_counters(counters_df, "count", capacity)
    estimates = dict(collect_sorted_rows(counters_df))
    assert len(estimates) <= capacity
    for key, count in Counter(row["key"] for row in rows).items():
        assert count - len(rows) / (capacity + 1) <= estimates.get(key, 0) <= count
