"""Command-line interface: parse arguments, run a command, and show or save its result."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import UTC, datetime

from spend_outcomes import commands
from spend_outcomes.errors import SpendOutcomesError
from spend_outcomes.plans.dashboard import REPORTS
from spend_outcomes.plans.scoring import DEFAULT_CHANGE
from spend_outcomes.session import build_session
from spend_outcomes.sources.base import DEFAULT_FETCH_SIZE
from spend_outcomes.storage.workspace import Workspace


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


_ARGUMENTS = {
    "--source": {
        "help": "a folder of Parquet tables or a JDBC URL; by default from the settings"
    },
    "--fetch-size": {
        "type": int,
        "default": DEFAULT_FETCH_SIZE,
        "help": "rows per fetch",
    },
    "--state": {"help": "keep only this state"},
    "--size-band": {"help": "keep only this size band"},
    "--category": {"action": "append", "help": "a spending category; may be repeated"},
    "--variable": {"help": "a score column or a spending category"},
    "--change": {
        "type": float,
        "default": DEFAULT_CHANGE,
        "help": "0.1 means a tenth more",
    },
    "--since": {
        "type": _instant,
        "help": "an ISO date or time, UTC unless it has an offset",
    },
    "report": {"choices": [report.__name__ for report in REPORTS]},
    "analysis": {"choices": list(commands.ANALYSES)},
    "audit": {"choices": list(commands.AUDITS)},
    "stream": {"choices": list(commands.STREAMS)},
}

_COMMANDS = {
    commands.extract: ["--source"],
    commands.extract_candidates: ["--source", "--fetch-size"],
    commands.study: ["--source"],
    commands.ingest: ["--source"],
    commands.process: [],
    commands.model: [],
    commands.predict: [],
    commands.refit: [],
    commands.model_report: [],
    commands.score: ["--source"],
    commands.drift: ["--source"],
    commands.simulate: ["--category", "--change"],
    commands.dashboard: [],
    commands.show: ["report", "--state", "--size-band"],
    commands.scatter_points: [],
    commands.scatter: ["--category", "--state", "--size-band"],
    commands.outliers: ["--variable", "--state", "--size-band"],
    commands.lines: ["--state", "--size-band", "--category"],
    commands.wide: [],
    commands.analyze: ["analysis", "--category", "--state", "--size-band"],
    commands.audit: ["audit", "--source"],
    commands.revise_spending: ["--source"],
    commands.revise_long: ["--source"],
    commands.medians: ["--source", "--since"],
    commands.stream: ["stream", "--source"],
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--out", required=True, help="the folder in which the jobs keep outputs"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new path"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    common.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        metavar="KEY=VALUE",
        help="a setting",
    )
    parser = ArgumentParser(
        prog="spend-outcomes",
        description="Study how municipal spending relates to exam results.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spend_outcomes").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        result_df = options.command(Workspace.at(spark, options.out), options)
    except SpendOutcomesError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=40)
    return 0
