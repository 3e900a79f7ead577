"""Tests for each streaming job's output per micro-batch, with restarts between batches."""

from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from logtally.domain import words
from logtally.jobs import color_counter, word_counter
from logtally.jobs.balance_keeper import BalanceAlerts, BalanceKeeper
from logtally.jobs.color_counter import ColorChangelog, ColorCounter, VoteTopicCounter
from logtally.jobs.purchase_enricher import INNER_LOG, LEFT_LOG, PurchaseEnricher
from logtally.jobs.rollups import BalanceByColor
from logtally.jobs.topic_ingest import TopicIngest
from logtally.jobs.user_table import CityCounter, UserTableKeeper
from logtally.jobs.word_counter import WordChangelog, WordCounter
from logtally.plans import bank
from logtally.sources.connectors import FolderSink, FolderSource
from logtally.sources.records import WIRE_SCHEMA
from logtally.streaming.application import AlreadyRunningError, Batch, Settings, running
from logtally.streaming.saved_state import get_state_partitions
from tests.support import (
    START,
    write_stream_file,
    create_records_df,
    make_transaction_payload,
    record,
    collect_sorted_rows,
    write_rows,
)


def run_batches(app, *batches):
    """Write each batch to the application's first input and run the application after each."""
    input_dir = Path(app.settings.inputs[app.input_names[0]].path)
    for batch in batches:
        write_stream_file(input_dir, *batch)
        app.run()
    return app


def published_counts(app, log):
    rows = collect_sorted_rows(app.output.read(app.spark, log))
    return sorted(
        (batch_id, key, int.from_bytes(value, "big")) for key, value, batch_id in rows
    )


def test_word_counter_publishes_only_changed_totals(deploy):
    counter = run_batches(
        deploy(WordCounter), [record(0, "TICK tick Tock")], [record(1, "tick")]
    )
    published = published_counts(counter, word_counter.TOTALS_LOG)
    assert published == [(0, "tick", 2), (0, "tock", 1), (1, "tick", 3)]
    assert collect_sorted_rows(counter.lookup(["tick", "Tick"])) == [
        ("Tick", None),
        ("tick", 3),
    ]


def test_word_changelog_matches_batch_rebuild(spark, deploy):
    first_batch = [record(0, "testing Kafka Streams")]
    second_batch = [record(1, "testing Kafka again"), record(2, "KAFKA kafka Kafka")]
    streamed_df = run_batches(deploy(WordChangelog), first_batch, second_batch).steps()
    rebuilt_df = words.running_word_counts(
        words.extract_word_occurrences(
            create_records_df(spark, first_batch + second_batch)
        )
    )
    for changelog_df in (streamed_df, rebuilt_df):
        rows = collect_sorted_rows(
            changelog_df, "log_offset", "word_pos", "word", "running_count"
        )
        assert [row[2:] for row in rows] == [
            *(("testing", 1), ("kafka", 1), ("streams", 1)),
            *(("testing", 2), ("kafka", 2), ("again", 1)),
            *(("kafka", 3), ("kafka", 4), ("kafka", 5)),
        ]


def test_lookup_returns_null_before_first_batch_and_reads_one_partition_per_key(
    deploy, tmp_path
):
    counter = deploy(WordCounter, "words", False)
    balance_app = deploy(BalanceKeeper, "bank")
    with running(counter):
        assert collect_sorted_rows(counter.lookup(["w7"])) == [("w7", None)]
        write_stream_file(
            tmp_path / "lines", record(0, " ".join(f"w{i}" for i in range(20)))
        )
        counter.drain()
    assert collect_sorted_rows(balance_app.lookup(["ada"])) == [
        ("ada", None, None, None)
    ]
    lookup_keys = [f"w{i}" for i in range(6)]
    assert [collect_sorted_rows(counter.lookup([word])) for word in lookup_keys] == [
        [(word, 1)] for word in lookup_keys
    ]
    checkpoint = counter.checkpoint("totals")
    assert get_state_partitions(counter.spark, checkpoint, lookup_keys) == [0, 1]
    assert len(get_state_partitions(counter.spark, checkpoint, lookup_keys[:1])) == 1


def test_batch_receives_state_rows_only_for_its_keys(deploy, tmp_path, monkeypatch):
    counter = deploy(ColorCounter, until_caught_up=False)
    original_merge = Batch.merge
    state_row_counts = []

    def merge_spy(batch, *args):
        state_row_counts.append(batch.known.rows.count())
        return original_merge(batch, *args)

    monkeypatch.setattr(Batch, "merge", merge_spy)
    with running(counter):
        for votes in ([f"user{i},red" for i in range(500)], ["user7,blue", "new,blue"]):
            votes_with_offsets = enumerate(votes, 1_000 * len(state_row_counts))
            write_stream_file(
                tmp_path / "votes",
                *(record(offset, vote) for offset, vote in votes_with_offsets),
            )
            counter.drain()
    assert state_row_counts == [0, 1]
    assert collect_sorted_rows(counter.counts()) == [("blue", 2), ("red", 499)]


def test_state_persists_across_batches_in_one_catch_up_run(deploy, tmp_path):
    for offset, color in enumerate(("red", "green", "blue")):
        write_stream_file(tmp_path / "votes", record(offset, f"ada,{color}"))
    rate_limited_source = FolderSource(
        str(tmp_path / "votes"), options={"maxFilesPerTrigger": "1"}
    )
    counter = deploy(ColorCounter).with_inputs({"votes": rate_limited_source})
    counter.run()
    assert collect_sorted_rows(counter.counts()) == [
        ("blue", 1),
        ("green", 0),
        ("red", 0),
    ]
    run_batches(counter, [record(3, "ada,red")])
    assert collect_sorted_rows(counter.counts()) == [
        ("blue", 0),
        ("green", 0),
        ("red", 1),
    ]


def test_downstream_application_builds_user_table_from_published_votes(deploy):
    counter = run_batches(
        deploy(ColorCounter),
        [
            record(1, "ada,red"),
            record(0, "ada,green", partition=1),
            record(2, "bo,mauve"),
        ],
        [record(1, "ada,red"), record(3, ",BLUE")],
    )
    consumer = deploy(VoteTopicCounter, "reader")
    consumer = consumer.with_inputs(
        {"votes": counter.output.source(color_counter.VOTES_LOG)}
    )
    consumer.run()
    assert (
        collect_sorted_rows(consumer.users())
        == collect_sorted_rows(counter.users())
        == [("", "blue"), ("ada", "red")]
    )
    assert collect_sorted_rows(consumer.counts()) == collect_sorted_rows(
        counter.counts()
    )


def test_balances_tolerate_intermediate_int64_overflow_in_any_order(
    spark, deploy, tmp_path
):
    large_amount = 9 * 10**18
    signs_by_key = {
        "a": (1, 1, -1),
        "b": (1, -1, 1),
        "c": (-1, 1, 1),
        "beyond": (1, 1, 1),
    }
    records_by_offset = [
        [
            record(
                offset,
                make_transaction_payload(signs_by_key[key][offset] * large_amount),
                key,
                i,
            )
            for i, key in enumerate(signs_by_key)
        ]
        for offset in range(3)
    ]
    write_rows(
        tmp_path / "bank_transactions.parquet",
        [*records_by_offset[0], *records_by_offset[1], *records_by_offset[2]],
    )
    app = run_batches(
        deploy(BalanceKeeper),
        records_by_offset[0] + records_by_offset[1],
        records_by_offset[2],
    )
    expected = [
        ("a", large_amount),
        ("b", large_amount),
        ("beyond", None),
        ("c", large_amount),
    ]
    assert collect_sorted_rows(app.balances(), "customer", "balance") == expected
    assert (
        collect_sorted_rows(
            bank.bank_balance(spark, str(tmp_path)), "customer", "balance"
        )
        == expected
    )
    assert (
        str(3 * large_amount)
        in dict(collect_sorted_rows(app.balances(), "customer", "balance_json"))[
            "beyond"
        ]
    )


def test_color_counts_decrement_to_zero_and_ignore_invalid_or_stale_votes(deploy):
    counter = run_batches(
        deploy(ColorCounter),
        [
            record(10, "ada,red"),
            record(11, "bo,BLUE"),
            record(12, "ada,blue"),
            record(13, ",,"),
        ],
        [
            record(14, "bo,red"),
            record(15, "bo,yellow"),
            record(3, "ada,green", partition=1),
        ],
    )
    assert published_counts(counter, color_counter.COUNTS_LOG) == [
        *((0, "blue", 2), (0, "red", 0)),
        *((1, "blue", 1), (1, "green", 0), (1, "red", 1)),
    ]
    rejected_df = counter.store("counts").read(color_counter.REJECTS)
    assert collect_sorted_rows(rejected_df, "log_offset", "reason") == [
        (13, "only_commas"),
        (15, "bad_color"),
    ]
    assert collect_sorted_rows(counter.lookup(["green", "yellow"])) == [
        ("green", 0),
        ("yellow", None),
    ]


def test_color_changelog_emits_retraction_when_color_is_unchanged(deploy):
    first_vote = record(0, "ada,red")
    repeat_vote = record(1, "ada,red")
    changelog = run_batches(
        deploy(ColorChangelog), [first_vote], [first_vote, repeat_vote, repeat_vote]
    )
    rows = collect_sorted_rows(changelog.steps(), "log_offset", "step_no", "n_users")
    assert rows == [(0, 1, 1), (1, 0, 0), (1, 1, 1)]


def test_balance_keeper_sums_beyond_32_bits_and_deduplicates_quarantine(deploy):
    invalid_record = record(1, '{"amount":1}', "ada")
    app = run_batches(
        deploy(BalanceKeeper),
        [
            record(
                0, make_transaction_payload(2**31, "2024-03-02T05:24:52.123456Z"), "ada"
            ),
            invalid_record,
        ],
        [
            invalid_record,
            record(2, make_transaction_payload(2**31), "ada"),
            record(3, make_transaction_payload(9), key=None),
            record(4, make_transaction_payload(-5, "1950-01-01T00:00:00Z"), "bo"),
        ],
    )
    assert collect_sorted_rows(app.balances(), "customer", "balance_json") == [
        ("ada", '{"count":2,"balance":4294967296,"time":"2024-03-02T05:24:52.123Z"}'),
        ("bo", '{"count":1,"balance":-5,"time":"1970-01-01T00:00:00Z"}'),
    ]
    assert collect_sorted_rows(app.quarantine(), "msg_value", "reason") == [
        ('{"amount":1}', "bad_time")
    ]
    assert collect_sorted_rows(app.lookup(["bo"])) == [
        ("bo", 1, -5, datetime(1970, 1, 1, tzinfo=UTC))
    ]


def test_alerts_alternate_across_batches(deploy):
    transactions = [
        record(offset, make_transaction_payload(amount), "ada")
        for offset, amount in enumerate((5, -5, -1, -1, 2, 3, -4))
    ]
    alerts_df = run_batches(
        deploy(BalanceAlerts), transactions[:3], transactions[2:]
    ).alerts()
    assert collect_sorted_rows(alerts_df, "log_offset", "alert", "balance") == [
        (2, "overdrawn", -1),
        (4, "recovered", 0),
        (6, "overdrawn", -1),
    ]


def test_late_records_do_not_overwrite_newer_profiles_or_tombstones(deploy):
    app = run_batches(
        deploy(UserTableKeeper),
        [record(5, "new", "ada"), record(6, None, "bo"), record(7, None, "cy")],
        [record(1, "old", "ada"), record(2, "old", "bo"), record(8, "back", "cy")],
    )
    assert collect_sorted_rows(app.users(), "user_name", "profile") == [
        ("ada", "new"),
        ("cy", "back"),
    ]
    assert collect_sorted_rows(app.lookup(["ada", "bo"])) == [
        ("ada", "new"),
        ("bo", None),
    ]


def test_city_counts_reflect_updates_and_deletes(deploy):
    counter = run_batches(
        deploy(CityCounter),
        [
            record(0, "city=a", "ada"),
            record(1, "city=a", "bo"),
            record(2, "city=b", "cy"),
        ],
        [record(3, "city=c", "ada"), record(4, "city=b", "ada"), record(5, None, "bo")],
    )
    assert collect_sorted_rows(counter.counts()) == [("a", 0), ("b", 2), ("c", 0)]


def test_enricher_uses_latest_profiles_without_changing_earlier_output(
    deploy, tmp_path
):
    enricher = deploy(PurchaseEnricher, until_caught_up=False)
    write_stream_file(tmp_path / "profiles", record(0, "Ada", "ada"))
    write_stream_file(
        tmp_path / "purchases",
        record(0, "p0", "ada"),
        record(1, "p1", "bo"),
        record(2, "p2"),
    )
    with running(enricher):
        enricher.drain()
        write_stream_file(
            tmp_path / "profiles", record(1, "Bo", "bo"), record(2, None, "ada")
        )
        enricher.drain()
        write_stream_file(
            tmp_path / "purchases", record(3, "p3", "ada"), record(4, "p4", "bo")
        )
        enricher.drain()
    assert collect_sorted_rows(
        enricher.enriched(LEFT_LOG, "table_version"), "enriched", "table_version"
    ) == [
        ("Purchase=p0,UserInfo=Ada", 0),
        ("Purchase=p1,UserInfo=null", 0),
        ("Purchase=p3,UserInfo=null", 1),
        ("Purchase=p4,UserInfo=Bo", 1),
    ]
    assert collect_sorted_rows(enricher.enriched(INNER_LOG), "log_offset") == [
        (0,),
        (4,),
    ]
    assert collect_sorted_rows(enricher.lookup(["ada", "bo"])) == [
        ("ada", None),
        ("bo", "Bo"),
    ]


def test_reset_from_another_session_fails_and_preserves_running_enricher_state(
    spark, deploy, tmp_path
):
    enricher = deploy(PurchaseEnricher, until_caught_up=False, follow_profiles=False)
    sink = enricher.output
    write_stream_file(tmp_path / "profiles", record(0, "Ada", "ada"))
    with running(enricher):
        with pytest.raises(AlreadyRunningError):
            PurchaseEnricher(spark.newSession(), enricher.settings).reset()
        write_stream_file(tmp_path / "purchases", record(0, "p", "ada"))
        enricher.drain()
    assert collect_sorted_rows(sink.read(spark, LEFT_LOG), "msg_value") == [
        ("Purchase=p,UserInfo=Ada",)
    ]


@pytest.mark.parametrize("held_back", ["users", "purchases"])
def test_each_enricher_query_progresses_while_the_other_is_blocked(
    deploy, tmp_path, monkeypatch, held_back
):
    enricher = deploy(PurchaseEnricher, until_caught_up=False, load_first=False)
    method_name = "remember" if held_back == "users" else "publish"
    blocked_event = Event()
    resume_event = Event()
    original_method = getattr(Batch, method_name)

    def block_until_resumed(*args):
        blocked_event.set()
        assert resume_event.wait(120)
        return original_method(*args)

    monkeypatch.setattr(Batch, method_name, block_until_resumed)
    input_dirs = {"users": tmp_path / "profiles", "purchases": tmp_path / "purchases"}
    (unblocked_query,) = input_dirs.keys() - {held_back}
    with running(enricher):
        write_stream_file(input_dirs[held_back], record(0, held_back, "ada"))
        assert blocked_event.wait(60)
        for offset in range(2):
            write_stream_file(
                input_dirs[unblocked_query], record(offset, unblocked_query, "ada")
            )
            enricher.queries[unblocked_query].processAllAvailable()
        versions = (
            enricher.store(held_back).version,
            enricher.store(unblocked_query).version,
        )
        resume_event.set()
        enricher.drain()
    assert versions == (-1, 1)
    published = collect_sorted_rows(
        enricher.enriched(LEFT_LOG, "table_version"), "enriched", "table_version"
    )
    assert set(published) == {("Purchase=purchases,UserInfo=null", -1)}


def test_retried_batch_uses_same_table_version_for_both_outputs(
    deploy, tmp_path, monkeypatch
):
    enricher = deploy(PurchaseEnricher)
    original_publish = FolderSink.publish

    def fail_between_outputs(sink, log, *args):
        if log is INNER_LOG:
            raise OSError("lost the cluster")
        return original_publish(sink, log, *args)

    write_stream_file(tmp_path / "profiles", record(0, "before", "ada"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(FolderSink, "publish", fail_between_outputs)
        run_batches(enricher, [record(0, "p", "ada")])
    write_stream_file(tmp_path / "profiles", record(1, "after", "ada"))
    enricher.run()
    assert (
        collect_sorted_rows(enricher.both_outputs(), "enriched")
        == [("Purchase=p,UserInfo=before",)] * 2
    )


def test_vote_change_reassigns_full_balance_to_new_color(deploy, tmp_path):
    rollup = deploy(BalanceByColor)
    write_stream_file(tmp_path / "votes", record(0, "ada,red"), record(1, "cy,green"))
    run_batches(
        rollup,
        [
            record(0, make_transaction_payload(10), "ada"),
            record(1, make_transaction_payload(5), "bo"),
        ],
    )
    assert collect_sorted_rows(rollup.totals()) == [
        ("none", 1, 1, 5),
        ("red", 1, 1, 10),
    ]
    write_stream_file(tmp_path / "votes", record(2, "ada,blue"), record(3, "bo,blue"))
    run_batches(rollup, [record(2, make_transaction_payload(1), "ada")])
    assert collect_sorted_rows(rollup.totals()) == [("blue", 2, 3, 16)]


def test_ingested_topics_feed_downstream_applications(spark, deploy, tmp_path):
    ingest = deploy(TopicIngest)
    # Synthetic data: one value is encoded in Latin-1 and is not valid UTF-8.
    records = [
        record(0, b"caf\xe9", b"ada", topic="users"),
        record(0, b"", topic="a/b"),
    ]
    for batch in (records, [*records, record(0, None, topic="")]):
        write_stream_file(tmp_path / "wire", *batch, schema=WIRE_SCHEMA)
        ingest.run()
    assert collect_sorted_rows(ingest.records(), "topic", "msg_value", "damaged") == [
        ("", None, False),
        ("a/b", "", False),
        ("users", "caf�", True),
    ]
    assert len(list(Path(ingest.output.path).glob("topic_folder=*"))) == 3

    inputs = {"profiles": ingest.source("users")}
    ingest_settings = ingest.settings
    consumer = UserTableKeeper(
        spark,
        Settings("keeper", inputs, ingest_settings.output, ingest_settings.state, True),
    )
    consumer.run()
    assert collect_sorted_rows(consumer.users()) == [("ada", "caf�", START)]
