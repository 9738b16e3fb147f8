"""Command-line interface: one subcommand per job, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from agendario.functions.times import as_utc
from agendario.plans import (
    catalog,
    chat,
    dashboard,
    dead_letters,
    errors,
    extraction,
    ingest,
    service,
    training,
)
from agendario.session import build_session
from agendario.streaming.alerts import watch_crashes, watch_health
from agendario.streaming.catalog import follow_scraped_events
from agendario.streaming.chat import (
    limit_message_rate,
    report_reply_timeouts,
    serve_requests,
)
from agendario.streaming.kpis import (
    follow_error_rate,
    follow_service_health,
    follow_usage,
)
from agendario.streaming.runner import Cadence
from agendario.streaming.service import run_service

JOBS: Sequence[Callable[..., DataFrame]] = (
    ingest.parse_feeds,
    extraction.extract_pages,
    extraction.retry_dead_letters,
    ingest.parse_responses,
    ingest.check_yields,
    ingest.report_runs,
    dead_letters.record_failures,
    dead_letters.replay_failures,
    catalog.refresh_catalog,
    catalog.backfill_catalog,
    catalog.validate_staged_events,
    catalog.screen_inserts,
    catalog.upsert_staged_events,
    catalog.purge_catalog,
    chat.answer_requests,
    chat.answer_conversations,
    chat.log_model_answers,
    chat.check_replies,
    chat.send_recommendations,
    errors.alert_on_crashes,
    errors.feed_error_log,
    service.serve_period,
    dashboard.publish_dashboard,
    dashboard.publish_active_users,
    training.train_request_model,
    training.categorize_messages,
    training.train_event_model,
    training.categorize_staged_events,
    training.train_page_model,
    training.extract_with_page_model,
    training.extract_site_pages,
    serve_requests,
    limit_message_rate,
    report_reply_timeouts,
    watch_crashes,
    watch_health,
    follow_scraped_events,
    follow_usage,
    follow_error_rate,
    follow_service_health,
    run_service,
)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``1h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def lateness(text: str) -> timedelta | None:
    """Parse the allowed lateness: a duration, or ``any`` for no limit."""
    return None if text == "any" else duration(text)


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


OPTIONS: dict[str, dict[str, Any]] = {
    "input_dir": {"help": "folder with the input tables, each at NAME.parquet"},
    "output_dir": {
        "help": "folder for the catalog, the logs, the outbox and the models"
    },
    "state_dir": {"help": "folder from which this stream resumes"},
    "as_of": {"type": moment, "help": "the job's now, such as 2024-01-31T00:00"},
    "cutoff": {"type": moment, "help": "learn only from rows before this time"},
    "admin_chat": {"help": "chat id that gets alerts and reports"},
    "time_zone": {"help": "zone of calendar days and of dates without an offset"},
    "extractor": {
        "type": pkgutil.resolve_name,
        "help": "module:function of a page's text and url",
    },
    "skip_equal_pages": {
        "action": "store_true",
        "help": "one call per distinct text and run",
    },
    "max_calls": {"type": int, "help": "most calls for a page that keeps timing out"},
    "from_webhook": {
        "action": "store_true",
        "help": "read raw deliveries, not chat_messages",
    },
    "run_no": {"type": int, "help": "the number under which this run stores its rows"},
    "since": {"type": moment, "help": "take only what was received from this time on"},
    "until": {"type": moment, "help": "take only what was received before this time"},
    "min_yield": {
        "type": int,
        "help": "fewest events of a source that raise no warning",
    },
    "runs_per_commit": {"type": int, "help": "scrape runs per rewrite of the catalog"},
    "min_length": {"type": int, "help": "a usable reply is longer than this"},
    "markers": {"nargs": "+", "help": "texts of which a usable reply holds one"},
    "cooldown": {"type": duration, "help": "least time between alerts about one node"},
    "timeout": {"type": duration, "help": "how long a message may wait for its reply"},
    "messages_per_hour": {"type": int, "help": "each chat's limit"},
    "failures": {"type": int, "help": "failed checks in a row that make an outage"},
    "lateness": {
        "type": lateness,
        "help": "how long to wait for late rows, such as 30s, or any",
    },
    "close": {
        "action": "store_true",
        "help": "the input is complete: decide what still waits",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="agendario", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="new folder for the rows that the job returns"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result")
    if "every" in arguments:
        arguments["cadence"] = Cadence(
            arguments.pop("every"), arguments.pop("max_files_per_batch")
        )
    result = job(build_session(f"agendario {job.__name__}"), **arguments)
    if result_path:
        result.write.parquet(result_path)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "cadence":
        subparser.add_argument(
            "--every", type=duration, help="keep running, one batch this often"
        )
        subparser.add_argument(
            "--max-files-per-batch", type=int, help="bound on a batch's input"
        )
        return
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        **OPTIONS[parameter.name],
    )
