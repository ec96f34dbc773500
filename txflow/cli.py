"""Process a feed of payment transactions on Spark.

Brokers, topics and folders are set through environment variables, which the README lists.
"""

from __future__ import annotations

import inspect
import logging
import signal
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from txflow import commands
from txflow.plans.catalog import QUERIES
from txflow.session import start_session
from txflow.settings import Settings
from txflow.sources.topics import EARLIEST, parse_position

log = logging.getLogger(__name__)

# The shell's exit status for an interrupted command, so that no scheduler takes it for done.
_EXIT_INTERRUPTED = 130

_BYTES_HELP = "show a value that can't be decoded in hexadecimal"
_LIMIT_HELP = "stop after this many messages; 0 for no limit"
_START_HELP = 'earliest, latest or {"0": 512}'
_TABLE_HELP = "a detail table that no stream writes, which is changed in place"
_ONCE_HELP = "work off what the topic holds, then end"
_SAVE_HELP = "write the whole result to this new Parquet folder instead of printing it"
_TOPIC_HELP = "the topic's name; the input topic by default"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An interrupt or a termination signal stops its streams in good order."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txflow").setLevel(logging.INFO)

    settings = Settings.from_environment()
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    command = arguments.pop("command")
    try:
        with start_session(settings.spark_master) as spark:
            command(spark, settings, **arguments)
    except KeyboardInterrupt:
        log.info("stopped on request")
        sys.exit(_EXIT_INTERRUPTED)


def build_parser() -> ArgumentParser:
    """One subcommand per function of ``commands``, whose parameters its options fill."""
    parser = ArgumentParser(prog="txflow", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def subcommand(command: Callable[..., None]) -> ArgumentParser:
        own = subcommands.add_parser(
            command.__name__.replace("_", "-"), **_build_help_kwargs(command)
        )
        own.set_defaults(command=command)
        return own

    option = subcommand(commands.stream).add_argument
    option(
        "--outputs", nargs="+", choices=commands.OUTPUTS, default=commands.MAIN_OUTPUTS
    )
    option(
        "--preview", action="store_true", help="print three transactions of each batch"
    )
    option("--once", action="store_true", help=_ONCE_HELP)
    option(
        "--decode-once",
        action="store_true",
        help="feed all outputs from one decoded table",
    )
    option(
        "--keep-payload",
        action="store_true",
        help="add the original bytes to dead letters",
    )
    option("--quotes", help="the table of exchange rates, for the output 'converted'")
    option("--model", help="the saved fraud model, for the output 'fraud_scores'")

    option = subcommand(commands.publish).add_argument
    option("table", help="a Parquet table of transaction records")
    option("--topic", help=_TOPIC_HELP)

    option = subcommand(commands.read).add_argument
    option("--topic", help=_TOPIC_HELP)
    option("--start", type=parse_position, default=EARLIEST, help=_START_HELP)
    option("--limit", type=int, default=0, help=_LIMIT_HELP)
    option("--show-bytes", action="store_true", help=_BYTES_HELP)
    option(
        "--letters", action="store_true", help="decode dead letters, from their topic"
    )
    option("--save", help=_SAVE_HELP)

    option = subcommand(commands.follow).add_argument
    option("--topic", help=_TOPIC_HELP)
    option("--once", action="store_true", help=_ONCE_HELP)
    option("--start", type=parse_position, help=_START_HELP)
    option("--limit", type=int, default=0, help=_LIMIT_HELP)
    option("--show-bytes", action="store_true", help=_BYTES_HELP)

    option = subcommand(commands.resume).add_argument
    option(
        "commits", help="the Parquet folder of committed offsets, which is appended to"
    )
    option("--topic", help=_TOPIC_HELP)

    option = subcommand(commands.backfill).add_argument
    option("table", help="a Parquet table of transaction records")
    option("folder", help="where to keep the tables 'enriched' and 'rejects'")

    option = subcommand(commands.handover).add_argument
    option("table", help="a Parquet table of transaction records")
    option("--once", action="store_true", help=_ONCE_HELP)

    subcommand(commands.redrive)
    subcommand(commands.audit)

    option = subcommand(commands.compact).add_argument
    option("--table", help=_TABLE_HELP)
    option("--megabytes", type=int, default=128, help="the file size to aim at")
    option(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        help="the event days; all by default",
    )
    option(
        "--live", action="store_true", help="a stream may add to the table meanwhile"
    )

    option = subcommand(commands.rewrite_day).add_argument
    option("day", type=date.fromisoformat, help="the event day, such as 2025-03-31")
    option("--table", help=_TABLE_HELP)

    subcommand(commands.fold).add_argument("output", choices=commands.MERGED_OUTPUTS)

    option = subcommand(commands.obsolete_files).add_argument
    option(
        "table",
        help="the folder of a table that was compacted, rewritten or merged into",
    )

    option = subcommand(commands.train).add_argument
    option("data_dir", help="the folder of input tables")
    option("model", help="a new folder for the model")
    option(
        "--before",
        type=_utc_instant,
        required=True,
        help="later transactions are held out",
    )

    _add_query_subcommands(subcommand(commands.query))
    return parser


def _add_query_subcommands(parser: ArgumentParser) -> None:
    """One subcommand per query, with an option for each parameter that has a default."""
    names = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    readers = {datetime: _utc_instant, date: date.fromisoformat, int: int}
    for name, query in QUERIES.items():
        option = names.add_parser(name, **_build_help_kwargs(query)).add_argument
        option("data_dir", help="the folder of input tables")
        option("--save", help=_SAVE_HELP)
        for parameter in inspect.signature(query).parameters.values():
            default = parameter.default
            if default is not parameter.empty:
                flag = f"--{parameter.name.replace('_', '-')}"
                reader = readers[type(default)]
                option(flag, type=reader, default=default, help=f"{default} by default")


def _build_help_kwargs(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function)
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}


def _utc_instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
