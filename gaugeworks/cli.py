"""CLI with one subcommand per job. Each blocks until its job ends and exits with 1 on failure."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from gaugeworks.errors import JobError
from gaugeworks.functions.measures import HOT_THRESHOLD
from gaugeworks.functions.times import MINUTE
from gaugeworks.jobs.archive import compact_archive
from gaugeworks.jobs.backfill import publish_csv
from gaugeworks.jobs.catalog_merge import merge_crawl
from gaugeworks.jobs.dead_letters import republish_repaired
from gaugeworks.jobs.erasure import SensorErasure
from gaugeworks.jobs.extract import extract_catalog, resume_extract
from gaugeworks.jobs.load import load_catalog
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.jobs.refresh import CatalogRefresh
from gaugeworks.jobs.retention import ArchiveRetention
from gaugeworks.jobs.scan import read_responses, scan_pages
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.plans.index import discover_plans
from gaugeworks.session import build_session, local_tuning
from gaugeworks.sources.paged_api import PageRange
from gaugeworks.sources.tables import Table
from gaugeworks.sources.topics import open_topic
from gaugeworks.streaming import intake, sensor_state, topic_health
from gaugeworks.streaming.csv_folder import start_csv_watch
from gaugeworks.streaming.monitor import Monitor, backfill_and_monitor
from gaugeworks.streaming.runtime import StreamJob, StreamRun, await_all

# Streaming jobs that only need a source topic and one output table.
_STREAM_JOBS = {
    "chatty-sensors": topic_health.start_chatty_sensors,
    "heat-alerts": sensor_state.start_heat_alerts,
    "latest-readings": sensor_state.start_latest_readings,
    "silences": sensor_state.start_silence_alerts,
    "stamped-readings": intake.start_stamping,
    "traffic": topic_health.start_traffic_counts,
}

# Argument definitions shared across subcommands.
_ARGUMENTS = {
    "base_url": {"help": "address that a page number is appended to"},
    "source": {"help": "file or folder to read"},
    "target": {"help": "folder to write"},
    "staging": {"help": "folder for the Avro extract"},
    "table": {"help": "table name, with or without a database"},
    "topic": {"help": "FOLDER of JSON lines, parquet:FOLDER or kafka://SERVERS/NAME"},
    "hot_table": {"help": "table for the readings above the threshold"},
    "window_table": {"help": "table for the average and count per window"},
    "summary_table": {"help": "table for the daily summaries of expired readings"},
    "published_on": {
        "type": date.fromisoformat,
        "help": "UTC day whose messages are taken in",
    },
    "roster": {"help": "Parquet file or folder that lists the sensors to keep"},
    "job": {"choices": _STREAM_JOBS, "help": "what to keep in the table"},
    "plan": {"help": "name of a plan; the command 'plans' lists them"},
    "data_dir": {"help": "folder that holds the recorded datasets"},
    "--pages": {"type": int, "required": True, "help": "number of the last page"},
    "--attempts": {"type": int, "default": 3, "help": "requests per page at most"},
    "--timeout": {
        "type": float,
        "default": 30.0,
        "help": "seconds to wait for an answer",
    },
    "--connections": {
        "type": int,
        "help": "requests in flight; one per core by default",
    },
    "--quarantine": {"required": True, "help": "table for rejected input"},
    "--strict": {"action": "store_true", "help": "fail on bad input"},
    "--ledger": {"required": True, "help": "table that records what is done"},
    "--run-id": {
        "required": True,
        "help": "give the same id again to go on after a failure",
    },
    "--device": {
        "action": "append",
        "default": [],
        "help": "only this device; may be repeated",
    },
    "--day": {
        "action": "append",
        "type": date.fromisoformat,
        "help": "only this UTC day",
    },
    "--checkpoint": {"required": True, "help": "shared folder for the job's progress"},
    "--interval": {
        "help": "keep running, e.g. '1 minute'; else stop when the input is read"
    },
    "--wait-seconds": {
        "type": int,
        "default": MINUTE,
        "help": "time to hold a window open",
    },
    "--idle-seconds": {
        "type": float,
        "help": "how often a quiet topic's clock is moved along",
    },
    "--retention-days": {
        "type": int,
        "default": 3,
        "help": "days for which readings are kept",
    },
    "--final": {
        "action": "store_true",
        "help": "the input has ended: close the last windows",
    },
    "--window-seconds": {"type": int, "default": MINUTE, "help": "window length"},
    "--threshold": {"type": float, "default": HOT_THRESHOLD, "help": "hot above this"},
    "--by-reading-time": {
        "action": "store_true",
        "help": "window by the sensors' own clocks",
    },
    "--output": {
        "help": "folder for the whole result as Parquet; else the first rows are shown"
    },
}

_Action = Callable[[SparkSession, Namespace], None]
_COMMANDS: list[tuple[_Action, list[str]]] = []


def _register_command(arg_names: str) -> Callable[[_Action], _Action]:
    def register(action: _Action) -> _Action:
        _COMMANDS.append((action, arg_names.split()))
        return action

    return register


@_register_command("base_url target --pages --attempts --timeout --connections")
def _scan(spark: SparkSession, args: Namespace) -> None:
    """Fetch a range of API pages and save the responses."""
    results = scan_pages(
        spark,
        PageRange(args.base_url, args.pages),
        args.target,
        attempts=args.attempts,
        timeout_seconds=args.timeout,
        connections=args.connections,
    )
    print(f"{results.dropna().count()} of {args.pages} pages answered")


@_register_command("source target --quarantine --strict")
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract saved pages to Avro, overwriting any previous extract."""
    print(
        extract_catalog(
            read_responses(spark, args.source), args.target, _quarantine(args)
        )
    )


@_register_command("source target --ledger --quarantine")
def _resume_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the saved pages that earlier runs have not finished."""
    resume_extract(
        read_responses(spark, args.source), args.target, args.ledger, args.quarantine
    )


@_register_command("source table --quarantine --strict")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the character table with an Avro extract."""
    print(load_catalog(spark, args.source, args.table, _quarantine(args)))


@_register_command("source staging table --run-id --strict")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Extract and load saved pages, skipping completed stages."""
    refresh = CatalogRefresh(spark, args.source, args.staging, args.table, args.strict)
    refresh.run(args.run_id).show()


@_register_command("source table --quarantine --strict")
def _merge_crawl(spark: SparkSession, args: Namespace) -> None:
    """Merge saved pages into a character table by id."""
    merge_crawl(read_responses(spark, args.source), args.table, _quarantine(args))


@_register_command("source topic --quarantine --strict --device")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files as JSON messages."""
    devices = create_literal_df(
        spark, [[device] for device in args.device], "sensor string"
    )
    topic = open_topic(spark, args.topic)
    print(publish_csv(spark, args.source, topic, _quarantine(args), devices=devices))


@_register_command("source topic --checkpoint --ledger --quarantine --interval")
def _watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and publish each new CSV file once."""
    run = StreamRun(args.checkpoint, args.interval)
    topic = open_topic(spark, args.topic)
    await_all(
        start_csv_watch(spark, args.source, run, topic, args.ledger, args.quarantine)
    )


@_register_command(
    "topic hot_table window_table --checkpoint --quarantine --strict --window-seconds --threshold "
    "--by-reading-time --interval --wait-seconds --idle-seconds --final"
)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into a table of hot readings and a table of window averages."""
    monitor = Monitor(
        args.hot_table,
        args.window_table,
        None if args.strict else args.quarantine,
        args.window_seconds,
        args.threshold,
        args.by_reading_time,
    )
    _run_streaming_job(spark, args, monitor.start)


@_register_command(
    "job topic table --checkpoint --interval --wait-seconds --idle-seconds --final"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into a table of alerts, sensor states or traffic metrics."""
    _run_streaming_job(spark, args, partial(_STREAM_JOBS[args.job], table=args.table))


@_register_command(
    "source topic hot_table window_table --checkpoint --quarantine --strict"
)
def _backfill_and_monitor(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files and backfill the hot and window tables from them by event time."""
    monitor = Monitor(args.hot_table, args.window_table, by_reading_time=True)
    topic = open_topic(spark, args.topic)
    quarantine = _quarantine(args)
    print(
        backfill_and_monitor(
            spark, args.source, topic, quarantine, monitor, args.checkpoint
        )
    )


@_register_command("table topic --ledger --quarantine")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair and republish the messages in a stream's quarantine table."""
    rejected = Table(spark, args.table, intake.REJECTED_MESSAGES_LAYOUT).create().read()
    topic = open_topic(spark, args.topic)
    republish_repaired(rejected, topic, args.ledger, Quarantine(args.quarantine))


@_register_command("source table --quarantine --strict --day")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact Parquet readings into the archive by day, dropping exact duplicates."""
    readings = spark.read.parquet(args.source)
    compact_archive(readings, args.table, _quarantine(args), args.day).orderBy(
        "day"
    ).show()


@_register_command(
    "source table summary_table published_on --quarantine --retention-days"
)
def _roll_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a day of Parquet deliveries and replace expired readings with daily summaries."""
    retention = ArchiveRetention(
        args.table, args.summary_table, args.quarantine, args.retention_days
    )
    retention.run(
        spark.read.parquet(args.source, recursiveFileLookup=True), args.published_on
    )


@_register_command("roster table hot_table window_table")
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete sensors that are not on the roster from the archive and its derived tables."""
    erasure = SensorErasure(args.table, args.hot_table, args.window_table)
    erasure.erase_unlisted(spark.read.parquet(args.roster))


@_register_command("plan data_dir --output")
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on the recorded datasets."""
    plan = discover_plans().get(args.plan)
    if plan is None:
        raise JobError(f"there is no plan {args.plan}")
    result = plan(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _quarantine(args: Namespace) -> Quarantine:
    return Quarantine(args.quarantine, args.strict)


def _run_streaming_job(spark: SparkSession, args: Namespace, job: StreamJob) -> None:
    run = StreamRun(args.checkpoint, args.interval, args.wait_seconds, args.final)
    deliveries = open_topic(spark, args.topic).stream()
    queries = job(deliveries, replace(run, final=False))
    if run.interval and args.idle_seconds:
        run.tick_while_idle(spark, queries, args.idle_seconds)
    await_all(queries)
    # Finalize in a second run so a rate-limited topic is fully consumed before the windows close.
    if run.final:
        await_all(job(deliveries, run))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for action, arg_names in _COMMANDS:
        name = action.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("plans", help="List the plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name:32} {plan.__doc__}")
        return 0
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"gaugeworks {args.command}"
        )
        with local_tuning(spark):
            args.action(spark, args)
    except (JobError, PySparkException, ValueError) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0
