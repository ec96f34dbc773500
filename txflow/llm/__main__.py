"""Run a corpus query over a directory of tables and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from txflow.llm import queries
from txflow.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m txflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument("folder", help="the folder of the corpus tables")
            subparser.add_argument("result", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with start_session() as spark:
        args.query(spark, args.folder).write.parquet(args.result)


if __name__ == "__main__":
    main()
