"""Command-line interface with one subcommand per job.

Options and their defaults are derived from each job's function signature, so the two stay in
sync. Three parameters expand to multiple options: `run`, `window` and `topic`.
"""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from shopsignal.functions.times import parse_duration
from shopsignal.functions.windows import SlidingWindow
from shopsignal.plans.catalog import QUERIES
from shopsignal.plans.ingest.deliveries import load_access_log, load_behavior_file
from shopsignal.plans.ingest.lateness import run_late_report
from shopsignal.plans.ingest.repeats import run_behavior_dedupe
from shopsignal.plans.ingest.topic import publish_file, run_topic_landing
from shopsignal.plans.items.history import backfill_hot_items, merge_behavior_file
from shopsignal.plans.items.live import run_hot_items, run_publish_and_rank
from shopsignal.plans.logins.follow_ups import (
    run_login_notifications,
    run_most_alerted_users,
    run_suspect_purchases,
)
from shopsignal.plans.logins.live import (
    run_guessed_passwords,
    run_login_bursts,
    run_login_pairs,
    run_new_addresses,
)
from shopsignal.plans.orders.live import run_order_status, run_order_timeouts
from shopsignal.plans.orders.settlement import backfill_order_outcomes, settle_orders
from shopsignal.plans.shoppers.audience import summarize_audiences
from shopsignal.plans.shoppers.live import (
    run_audience,
    run_cart_outcomes,
    run_shopper_visits,
)
from shopsignal.plans.traffic.live import run_hot_urls, run_hourly_urls, run_url_counts
from shopsignal.plans.traffic.urls import backfill_hot_urls
from shopsignal.session import build_session
from shopsignal.sources.topics import DEFAULT_TOPIC, open_topic
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun, Until
from shopsignal.streaming.sinks import CONSOLE, print_rows


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a directory of shop tables and write to a new table or the console."""
    result_df = QUERIES[name](spark, data_dir)
    if output == CONSOLE:
        print_rows(result_df)
    else:
        result_df.write.parquet(output)


COMMANDS: dict[str, Callable] = {
    "hot-items": run_hot_items,
    "hot-urls": run_hot_urls,
    "login-bursts": run_login_bursts,
    "login-pairs": run_login_pairs,
    "order-timeouts": run_order_timeouts,
    "publish": publish_file,
    "publish-and-rank": run_publish_and_rank,
    "land-topic": run_topic_landing,
    "late-report": run_late_report,
    "dedupe-behavior": run_behavior_dedupe,
    "url-counts": run_url_counts,
    "hourly-urls": run_hourly_urls,
    "guessed-passwords": run_guessed_passwords,
    "new-addresses": run_new_addresses,
    "login-notifications": run_login_notifications,
    "most-alerted-users": run_most_alerted_users,
    "suspect-purchases": run_suspect_purchases,
    "order-status": run_order_status,
    "cart-outcomes": run_cart_outcomes,
    "shopper-visits": run_shopper_visits,
    "audience": run_audience,
    "load-behavior": load_behavior_file,
    "load-access-log": load_access_log,
    "backfill-hot-items": backfill_hot_items,
    "backfill-hot-urls": backfill_hot_urls,
    "backfill-orders": backfill_order_outcomes,
    "merge-behavior": merge_behavior_file,
    "settle-orders": settle_orders,
    "summarize-audiences": summarize_audiences,
    "query": run_query,
}
# Streaming jobs run until stopped, except these, whose input is finite.
FINITE_JOBS = (run_publish_and_rank,)


def duration(text: str) -> int:
    """Parse a duration option into seconds."""
    return parse_duration(text)


def allowance(text: str) -> int:
    """Parse a watermark delay into seconds; `any` means unbounded."""
    return UNBOUNDED_WATERMARK_DELAY if text == "any" else parse_duration(text)


def assignment(text: str) -> tuple[str, str]:
    """Parse `key=value` into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def _duration_option(help_text: str) -> dict:
    return {"type": duration, "metavar": "DURATION", "help": help_text}


def _sink_option(label: str) -> dict:
    return {
        "default": CONSOLE,
        "help": f"where {label} go: '{CONSOLE}' or the path of a table",
    }


OPTIONS: dict[str, dict] = {
    "source": {"help": "input file or folder"},
    "logins": {"help": "file or folder of login events"},
    "behavior": {"help": "file or folder of behavior events"},
    "archive": {"help": "typed behavior events to merge first"},
    "data_dir": {"help": "folder with one <feed>.parquet per feed"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "output": {"help": f"path of a new table, or '{CONSOLE}' for a small result"},
    "sink": _sink_option("results"),
    "timeout_sink": _sink_option("timed-out orders"),
    "abandoned_sink": _sink_option("abandoned carts"),
    "table": {"help": "path of the table to keep"},
    "timeout_table": {"help": "path of the table of timed-out orders"},
    "quarantine": {"help": "path of the table of malformed lines"},
    "store": {"help": "folder of the tables that runs share"},
    "first_date": {"type": date.fromisoformat, "help": "first UTC date, as yyyy-mm-dd"},
    "last_date": {
        "type": date.fromisoformat,
        "help": "last UTC date, if more than one",
    },
    "top": {"type": int, "help": "places in a ranking"},
    "threshold": {"type": int, "help": "failures it takes to raise an alert"},
    "gap": _duration_option("longest pause between events that belong together"),
    "within": _duration_option("a match must span less than this"),
    "deadline": _duration_option("a follow-up must come in less than this"),
    "cooldown": _duration_option("least time between two notifications of a user"),
    "max_disorder": {
        "type": allowance,
        "metavar": "DURATION",
        "help": "how far an event may lag the newest without being late, or 'any'",
    },
    "zone": {"help": "time zone of log lines and reports"},
    "strict": {
        "action": "store_true",
        "help": "stop at a malformed line instead of skipping it",
    },
    "replace": {
        "action": "store_true",
        "help": "a changed file repairs the one loaded before it",
    },
    "latest": {
        "action": argparse.BooleanOptionalAction,
        "help": "join the topic at its latest offsets (default: only on Kafka)",
    },
    "as_rows": {
        "action": "store_true",
        "help": "give a row per rank instead of a text report",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "shopsignal",
        epilog="Durations are in seconds unless they have a unit, as in 5m or 1h.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
        if job in FINITE_JOBS:
            subparser.set_defaults(until=Until.END_OF_INPUT.value)
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed command line."""
    factories = {
        "run": lambda: StreamRun(args.checkpoint, Until(args.until), args.batch_limit),
        "window": lambda: SlidingWindow(args.window, args.slide),
        "topic": lambda: open_topic(args.broker, args.topic, dict(args.kafka_option)),
    }
    names = [
        parameter.name for parameter in _get_job_parameters(COMMANDS[args.command])
    ]
    return {
        name: factories[name]() if name in factories else getattr(args, name)
        for name in names
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A streaming job that runs until stopped blocks here."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_arguments(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(f"shopsignal {args.command}")
    COMMANDS[args.command](spark, **job_kwargs)
    if "run" in job_kwargs and job_kwargs["run"].until is Until.STOPPED:
        _wait_for_stop(spark)


def _wait_for_stop(spark: SparkSession) -> None:
    """Wait for SIGINT, SIGTERM or a query failure, then stop all queries."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    try:
        while not (stop_event.is_set() or spark.streams.awaitAnyTermination(1)):
            pass
    finally:
        for query in spark.streams.active:
            query.stop()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    _spark, *parameters = inspect.signature(job).parameters.values()
    return parameters


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def add(flag: str, **kwargs: Any) -> None:
        if kwargs.get("default") is not None and "action" not in kwargs:
            kwargs["help"] += " (default: %(default)s)"
        subparser.add_argument(flag, **kwargs)

    if parameter.name == "run":
        add(
            "--checkpoint",
            required=True,
            help="shared folder for the job's progress and state",
        )
        stop_choices = [condition.value for condition in Until]
        add(
            "--until",
            choices=stop_choices,
            default=Until.STOPPED.value,
            help="when to stop",
        )
        add(
            "--batch-limit",
            type=int,
            help="most files, or Kafka records, per micro-batch",
        )
    elif parameter.name == "window":
        add(
            "--window",
            default=parameter.default.size,
            **_duration_option("length of a window"),
        )
        add(
            "--slide",
            default=parameter.default.slide,
            **_duration_option("time between windows"),
        )
    elif parameter.name == "topic":
        add("--broker", required=True, help="kafka://host:port, or a folder of topics")
        add("--topic", default=DEFAULT_TOPIC, help="name of the topic")
        add(
            "--kafka-option",
            action="append",
            default=[],
            type=assignment,
            metavar="KEY=VALUE",
            help="option for Spark's Kafka connector; may be repeated",
        )
    else:
        defaults = (
            {}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        kwargs = defaults | OPTIONS[parameter.name]
        add(
            f"--{parameter.name.replace('_', '-')}",
            required="default" not in kwargs,
            **kwargs,
        )
