"""CLI subcommand and argument definitions."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

from orderlake.catalog import discover_queries
from orderlake.cli import commands
from orderlake.jobs.refresh import TIME_LIMITS
from orderlake.masking.policy import Unmapped
from orderlake.masking.stand_ins import DEFAULT_SEED
from orderlake.plans.gold import REPORT_TABLE
from orderlake.serving.reads import DEFAULT_PAGE_SIZE
from orderlake.settings import (
    DEFAULT_HISTORY_MONTHS,
    DEFAULT_ORDER_TYPES,
    DEFAULT_PLANTS,
)
from orderlake.streaming.jobs import STREAMS

DEFAULT_SYNTHETIC_ORDERS = 300


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which stores the selected subcommand's handler in `command`."""
    arg_builders_by_command = {
        commands.run_refresh: [_extracts, _store, _clock, _scope, _time_limits],
        commands.run_update: [_source, _store, _clock],
        commands.run_headers: [_source, _store, _clock],
        commands.run_plan: [_store, _clock, _history],
        commands.run_mask: [_extracts, _output, _clock, _masking],
        commands.run_page: [_store, _request],
        commands.run_history: [_store, _business_key],
        commands.run_export: [_store, _output],
        commands.run_sql: [_store, _statement, _result],
        commands.run_views: [_store, _tables],
        commands.run_superseded: [_store],
        commands.run_stream: [_stream, _source, _store, _clock, _scope],
        commands.run_query: [_query, _source, _clock, _scope, _result],
    }
    parser = ArgumentParser(
        "orderlake", description="Prepare ERP orders for demand planning."
    )
    _add_key_value_option(
        parser, "--conf", "a Spark setting; it overrides the recommended ones"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_builders in arg_builders_by_command.items():
        subparser = subparsers.add_parser(
            command.__name__.removeprefix("run_"),
            help=_get_doc_summary(command),
            description=inspect.getdoc(command),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_args in arg_builders:
            add_args(subparser)
    return parser


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _source(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder with the input")


def _extracts(parser: ArgumentParser) -> None:
    _source(parser)
    parser.add_argument(
        "--parquet", action="store_true", help="the extracts are Parquet, not CSV"
    )
    parser.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="promise that no CSV value holds a line break, which saves a scan",
    )


def _store(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of the table store")


def _clock(parser: ArgumentParser) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="in UTC; by default now",
    )


def _scope(parser: ArgumentParser) -> None:
    for flag, codes in {
        "--plants": DEFAULT_PLANTS,
        "--order-types": DEFAULT_ORDER_TYPES,
    }.items():
        parser.add_argument(
            flag, default=",".join(codes), help="by default %(default)s"
        )


def _time_limits(parser: ArgumentParser) -> None:
    for stage, seconds in TIME_LIMITS.items():
        help_text = (
            "cancel an attempt at this stage after so long; by default %(default)d"
        )
        parser.add_argument(
            f"--{stage}-seconds", type=float, default=seconds, help=help_text
        )


def _history(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history-months",
        type=int,
        default=DEFAULT_HISTORY_MONTHS,
        help="how many months before the run the series cover; by default %(default)s",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="new folder for the output")


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="write the rows here as Parquet instead of printing CSV"
    )


def _masking(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--vault", required=True, help="private folder for the dictionary"
    )
    parser.add_argument(
        "--unmapped",
        type=Unmapped,
        choices=list(Unmapped),
        default=Unmapped.NULL,
        help="what becomes of an identifier without a token; by default %(default)s",
    )
    parser.add_argument(
        "--salt-file", type=Path, help="local file with a secret for the hashes"
    )
    parser.add_argument(
        "--real-orders", action="store_true", help="mask orders, invent none"
    )
    parser.add_argument(
        "--orders",
        type=int,
        default=DEFAULT_SYNTHETIC_ORDERS,
        help="how many orders to invent",
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="for the invented orders"
    )
    parser.add_argument(
        "--store", help="also refresh this store from the masked export"
    )


def _request(parser: ArgumentParser) -> None:
    for flag in ("--plant", "--order-type", "--key"):
        parser.add_argument(flag, help="keep the rows with exactly this value")
    parser.add_argument("--page", type=int, default=1)
    parser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)


def _business_key(parser: ArgumentParser) -> None:
    parser.add_argument("key")
    parser.add_argument(
        "--out", help="write the lines into this new folder instead of printing"
    )


def _statement(parser: ArgumentParser) -> None:
    parser.add_argument("statement")
    _add_key_value_option(
        parser, "--param", "the text for the statement's marker :NAME"
    )


def _tables(parser: ArgumentParser) -> None:
    parser.add_argument(
        "tables", nargs="*", default=[REPORT_TABLE], help="by default the report"
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--interval", help="like '5 minutes'; without it, catch up and end"
    )


def _query(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument(
        "name", choices=sorted(queries), metavar="name", help="see below"
    )
    parser.epilog = "\n".join(
        f"{name}: {_get_doc_summary(query)}" for name, query in queries.items()
    )
