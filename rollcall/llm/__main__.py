"""Command-line entry point: ``python -m rollcall.llm <query> <data> <output>``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from rollcall.llm import queries
from rollcall.session import build_session
from rollcall.sources.storage import Storage


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its result as Parquet."""
    parser = ArgumentParser(prog="rollcall.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("data", help="the folder of <table>.parquet")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(arguments)
    spark = build_session()
    Storage(spark).refuse_existing(args.output)
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
