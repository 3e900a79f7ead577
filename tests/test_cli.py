import json
import os
import signal
from functools import partial
from pathlib import Path

import pytest

from logtally import cli
from logtally.jobs.catalog import JOBS, read_deployment
from logtally.jobs.word_counter import TOTALS
from logtally.plans.catalog import PLANS
from logtally.sources.connectors import BrokerSink, BrokerSource
from logtally.sources.store import Store, load_table
from tests.support import write_stream_file, record, collect_sorted_rows, write_rows

CONFIG_TEMPLATE = """
state = "{root}/state"
output = "{root}/output"
until_caught_up = {until_caught_up}
partitions = 2

[[application]]
app_id = "colors"
job = "color_counter"
inputs.votes = "{root}/votes"
options.allowed = ["teal"]

[[application]]
app_id = "bank"
job = "balance_keeper"
inputs.transactions = "{root}/produced/bank_transactions"
"""


@pytest.fixture
def logtally(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def deployment(root: Path, until_caught_up: bool) -> Path:
    path = root / "deployment.toml"
    path.write_text(
        CONFIG_TEMPLATE.format(root=root, until_caught_up=json.dumps(until_caught_up))
    )
    return path


def test_list_describes_every_plan_and_job(logtally):
    names = {
        line.split()[0]
        for line in logtally("list").splitlines()
        if len(line.split()) > 3
    }
    assert names == {*PLANS, *JOBS}


@pytest.mark.parametrize("plan", ["word_count", "word_top"])
def test_rerun_overwrites_output(spark, logtally, tmp_path, plan):
    for text in ("old words", "new new"):
        write_rows(tmp_path / "text_lines.parquet", [record(0, text)])
        logtally("run", plan, tmp_path, "--output", tmp_path / "result")
    result_df = load_table(spark, str(tmp_path / "result"))
    assert collect_sorted_rows(result_df, "word", "occurrences") == [("new", 2)]
    assert len(logtally("superseded", tmp_path / "result").splitlines()) == 1


def test_deployment_start_lookup_and_reset(logtally, tmp_path):
    config_path = deployment(tmp_path, until_caught_up=True)
    write_stream_file(tmp_path / "votes", record(0, "ada,teal"), record(1, "bo,red"))
    logtally(
        "produce",
        "--count",
        7,
        "--customers",
        "ada",
        "bo",
        "--output",
        tmp_path / "produced",
    )

    def run_and_get_progress(*app_ids):
        lines = logtally(
            "start", config_path, *app_ids, "--poll-seconds", 0.1
        ).splitlines()
        return sorted(
            (b["query_name"], b["input_rows"]) for b in map(json.loads, lines)
        )

    assert run_and_get_progress() == [("balances", 7), ("counts", 2), ("quarantine", 7)]
    assert "|teal|1|" in logtally("lookup", config_path, "colors", "teal").replace(
        " ", ""
    )
    assert "|ada|4|" in logtally("lookup", config_path, "bank", "ada").replace(" ", "")
    logtally("reset", config_path, "colors")
    assert run_and_get_progress("bank") == []
    assert run_and_get_progress() == [("counts", 2)]
    with pytest.raises(SystemExit, match="no application unknown"):
        logtally("stop", config_path, "unknown")


def test_sigterm_stops_applications(spark, logtally, tmp_path, monkeypatch):
    def send_sigterm():
        assert spark.streams.active
        os.kill(os.getpid(), signal.SIGTERM)

    (tmp_path / "votes").mkdir()
    monkeypatch.setattr(cli, "serve", partial(cli.serve, on_poll=send_sigterm))
    logtally(
        "start",
        deployment(tmp_path, until_caught_up=False),
        "colors",
        "--poll-seconds",
        0.1,
    )
    assert not spark.streams.active


def test_export_import_and_catch_up(spark, logtally, tmp_path):
    log_dir, export_dir, import_dir, store_dir = (
        tmp_path / name for name in ("log", "lines", "copy", "store")
    )
    write_stream_file(log_dir, record(0, "a b a"))
    logtally("export", log_dir, export_dir)
    logtally("import", export_dir, import_dir, tmp_path / "quarantine")
    assert (
        logtally("catch-up", "words", import_dir, store_dir) == "merged new records\n"
    )
    assert logtally("catch-up", "words", import_dir, store_dir) == "nothing new\n"
    assert collect_sorted_rows(Store(spark, str(store_dir)).read(TOTALS)) == [
        ("a", 2),
        ("b", 1),
    ]


def test_lookup_users_queries_incrementally_built_table(spark, logtally, tmp_path):
    log_dir, store_dir, keys_dir, output_dir = (
        tmp_path / name for name in ("log", "store", "keys", "answers")
    )
    for records in (
        [record(0, "Ada", "ada"), record(1, "Bo", "bo")],
        [record(2, None, "bo")],
    ):
        write_stream_file(log_dir, *records)
        logtally("catch-up", "users", log_dir, store_dir)
    assert "|ada|Ada|" in logtally("lookup-users", store_dir, "ada").replace(" ", "")
    write_stream_file(
        keys_dir,
        *({"key": key} for key in ("ada", "bo", "bo", None)),
        schema="key string"
    )
    logtally(
        "lookup-users", store_dir, "--keys-table", keys_dir, "--output", output_dir
    )
    assert collect_sorted_rows(load_table(spark, str(output_dir))) == [
        ("ada", "Ada"),
        ("bo", None),
    ]


def test_parses_example_deployment(spark):
    example_path = Path(__file__).parents[1] / "examples" / "deployment.toml"
    settings = [
        app.settings for app in read_deployment(spark, example_path.read_text())
    ]
    assert [s.app_id for s in settings] == ["words", "colors", "balances", "purchases"]
    assert isinstance(settings[0].inputs["lines"], BrokerSource)
    assert isinstance(settings[0].output, BrokerSink)
