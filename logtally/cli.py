"""The ``logtally`` CLI: run plans, manage streaming apps, and import, export or produce topics."""

import inspect
import json
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from logtally.jobs import (
    balance_keeper,
    color_counter,
    producer,
    transaction_intake,
    user_table,
)
from logtally.jobs.catalog import JOBS, read_deployment
from logtally.jobs.catch_up import Step, catch_up
from logtally.jobs.word_counter import add_lines
from logtally.plans.catalog import PLANS
from logtally.sources.connectors import BrokerSink, FolderSink
from logtally.sources.json_lines import export_topic, import_topic
from logtally.sources.records import RECORD_SCHEMA
from logtally.sources.store import Store, save_table
from logtally.streaming.application import AlreadyRunningError, Application, serve

CATCH_UP_STEPS: dict[str, Step] = {
    "words": add_lines,
    "colors": color_counter.add_statements,
    "balances": balance_keeper.add_records,
    "ledger": transaction_intake.book_records,
    "users": user_table.upsert_users,
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression slows down planning for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except AlreadyRunningError as exc:
        raise SystemExit(str(exc)) from None


def _list(_args: Namespace) -> None:
    """List the plans and the streaming jobs."""
    for title, entries in (("Plans", PLANS), ("Streaming jobs", JOBS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:31}{inspect.getdoc(entry).splitlines()[0]}")


def _run_plan(args: Namespace) -> None:
    """Run a plan on a directory of archived logs, and save the result or show its first rows."""
    plan = PLANS[args.plan]
    plan_params = inspect.signature(plan).parameters
    if args.model and "model" not in plan_params:
        raise SystemExit(f"the plan {args.plan} learns no model")
    path_kwargs = {
        name: getattr(args, name) for name in ("output", "model") if name in plan_params
    }
    result = plan(_spark(), args.archive, **path_kwargs)
    if args.output is None:
        result.show()
    elif "output" not in plan_params:
        save_table(result, args.output)


def _start(args: Namespace) -> None:
    """Run a deployment's applications concurrently and report each batch as a JSON line."""
    applications = _load_applications(args.deployment, args.app_ids)
    for application in applications:
        application.observers.append(_report_batch)
    with _shutdown_signal() as shutdown:
        while not shutdown.is_set():
            try:
                return serve(applications, shutdown, poll_seconds=args.poll_seconds)
            except AlreadyRunningError:
                if not args.standby:
                    raise
                shutdown.wait(args.poll_seconds)


def _report_batch(record: dict) -> None:
    print(json.dumps(record), flush=True)


def _stop_applications(args: Namespace) -> None:
    """Request a graceful stop of running applications after their current batch."""
    for application in _load_applications(args.deployment, args.app_ids):
        application.request_stop()


def _reset_application(args: Namespace) -> None:
    """Reset a stopped application to replay from the earliest record. Existing output is kept."""
    for application in _load_applications(args.deployment, [args.app_id]):
        application.reset()


def _lookup_state(args: Namespace) -> None:
    """Look up keys in the state of a running or stopped application."""
    for application in _load_applications(args.deployment, [args.app_id]):
        if not hasattr(application, "lookup"):
            raise SystemExit(f"the job {application.job} answers no lookups")
        application.lookup(args.keys).show(len(args.keys), truncate=False)


def _lookup_users(args: Namespace) -> None:
    """Look up keys in a user table written by `catch-up users`."""
    if bool(args.keys) == bool(args.keys_table):
        raise SystemExit("give either keys or --keys-table")
    lookup_keys = args.keys or _spark().read.parquet(args.keys_table)
    result = user_table.lookup_users(Store(_spark(), args.store), lookup_keys)
    if args.output:
        save_table(result, args.output)
    else:
        result.show(len(args.keys) or 20, truncate=False)


def _catch_up(args: Namespace) -> None:
    """Incrementally merge new records from an archived log into stored tables."""
    changed = catch_up(
        Store(_spark(), args.store), _read_log(args.log), CATCH_UP_STEPS[args.tables]
    )
    print("merged new records" if changed else "nothing new")


def _repair_quarantined(args: Namespace) -> None:
    """Merge quarantined transactions with repairable timestamps into the ledger."""
    changed = transaction_intake.replay_quarantine(Store(_spark(), args.store))
    print("merged repaired records" if changed else "nothing to repair")


def _list_superseded(args: Namespace) -> None:
    """List a store's superseded directories, which new readers no longer use."""
    for folder in Store(_spark(), args.store).superseded():
        print(folder)


def _produce(args: Namespace) -> None:
    """Produce random transactions as a single batch or as a fixed-rate stream."""
    sink = FolderSink(args.output) if args.output else BrokerSink(args.servers)
    if args.checkpoint:
        stream_args = (
            _spark(),
            args.per_second,
            args.customers,
            args.seed,
            sink,
            args.checkpoint,
        )
        with _shutdown_signal() as shutdown:
            query = producer.start_producing(
                *stream_args, count=args.count, start=args.start
            )
            producer.stop_producing(query, args.count, shutdown.is_set)
    elif args.count is None:
        raise SystemExit("give --count, --checkpoint or both")
    else:
        start = args.start or datetime.now(UTC)
        is_new = producer.produce(
            _spark(), args.count, args.customers, start, args.seed, sink
        )
        print(f"added {args.count} records" if is_new else "this run is there already")


def _export_log(args: Namespace) -> None:
    """Export an archived log as JSON Lines."""
    export_topic(_read_log(args.log), args.lines)


def _import_log(args: Namespace) -> None:
    """Import JSON Lines into a new archived log and quarantine malformed lines."""
    import_topic(_spark(), args.lines, args.quarantine).write.parquet(args.log)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logtally")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run_plan)
    run.add_argument("plan", choices=PLANS, metavar="plan")
    run.add_argument("archive", help="folder with one <log>.parquet per log")
    run.add_argument(
        "--output", help="folder of the result table, which is replaced as a whole"
    )
    run.add_argument("--model", help="folder for the model, if the plan learns one")

    start = add_command("start", _start, "deployment")
    start.add_argument("app_ids", nargs="*", help="by default, all applications")
    start.add_argument("--poll-seconds", type=float, default=5)
    start.add_argument(
        "--standby", action="store_true", help="wait while they run elsewhere"
    )
    add_command("stop", _stop_applications, "deployment").add_argument(
        "app_ids", nargs="*"
    )
    add_command("reset", _reset_application, "deployment", "app_id")
    add_command("lookup", _lookup_state, "deployment", "app_id").add_argument(
        "keys", nargs="+"
    )

    incremental = add_command("catch-up", _catch_up)
    incremental.add_argument("tables", choices=CATCH_UP_STEPS)
    incremental.add_argument("log", help="Parquet file or folder of records")
    incremental.add_argument("store", help="folder of the tables and their offsets")
    users = add_command("lookup-users", _lookup_users, "store")
    users.add_argument("keys", nargs="*")
    users.add_argument(
        "--keys-table", help="Parquet table with the keys in its first column"
    )
    users.add_argument(
        "--output", help="folder for the answers; by default the first are shown"
    )
    add_command("repair", _repair_quarantined, "store")
    add_command("superseded", _list_superseded, "store")

    produce = add_command("produce", _produce)
    produce.add_argument("--customers", nargs="+", required=True)
    produce.add_argument("--seed", type=int, default=0)
    sink_group = produce.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--output", help="folder to publish to")
    sink_group.add_argument("--servers", help="broker to publish to")
    produce.add_argument("--count", type=int, help="publish this many")
    produce.add_argument(
        "--checkpoint", help="publish --per-second, with progress kept here"
    )
    produce.add_argument(
        "--start", type=datetime.fromisoformat, help="first time; by default now"
    )
    produce.add_argument("--per-second", type=int, default=10)

    add_command("export", _export_log, "log", "lines")
    add_command("import", _import_log, "lines", "log", "quarantine")
    return parser


def _spark() -> SparkSession:
    return SparkSession.builder.config(map=_SESSION_SETTINGS).getOrCreate()


def _read_log(path: str) -> DataFrame:
    return _spark().read.schema(RECORD_SCHEMA).parquet(path)


def _load_applications(
    deployment_path: str, app_ids: Sequence[str]
) -> list[Application]:
    applications = read_deployment(
        _spark(), Path(deployment_path).read_text(encoding="utf-8")
    )
    unknown_ids = set(app_ids) - {
        application.settings.app_id for application in applications
    }
    if unknown_ids:
        raise SystemExit(
            f"{deployment_path} has no application {', '.join(sorted(unknown_ids))}"
        )
    return [
        app for app in applications if not app_ids or app.settings.app_id in app_ids
    ]


@contextmanager
def _shutdown_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM."""
    shutdown = Event()
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, lambda *_: shutdown.set())
            stack.callback(signal.signal, signum, previous_handler)
        yield shutdown
