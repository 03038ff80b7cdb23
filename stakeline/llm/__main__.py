"""CLI for running a corpus query: ``python -m stakeline.llm NAME --data FOLDER --out FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from stakeline.errors import StakelineError
from stakeline.llm import queries
from stakeline.runtime.scratch import temporary_tables
from stakeline.runtime.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Apply a corpus operator to the tables of a data folder, and save its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m stakeline.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--out", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    try:
        with temporary_tables():
            args.query(get_or_create_session(), args.data).write.parquet(args.out)
    except StakelineError as error:
        parser.exit(1, f"error: {error}\n")


if __name__ == "__main__":
    main()
