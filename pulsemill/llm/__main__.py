"""Command-line interface for the corpus queries: ``python -m pulsemill.llm QUERY TABLES OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pulsemill.llm import queries
from pulsemill.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="pulsemill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("tables", help="the folder that holds the tables")
            subparser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
