"""Command-line interface for listing queries and running one against a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from purser.queries.catalog import all_queries
from purser.session import build_session
from purser.sources.store import StoredTable


def build_parser(
    queries: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, using its docstring as help. Defaults to all passenger queries."""
    parser = argparse.ArgumentParser(
        "purser", description="Profile, clean and analyse passenger lists with Spark."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in (queries or all_queries()).items():
        command = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        command.set_defaults(query=query, output=None)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="store the whole result as a Parquet table"
        )
        if "output" in inspect.signature(query).parameters:
            command.add_argument(
                "--output",
                metavar="FOLDER",
                help="where the job writes; reuse it to rerun or resume",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    """Run the query named on the command line and print the first rows of its result."""
    options = build_parser(queries).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("purser").setLevel(logging.INFO)

    spark = build_session(f"purser {options.query.__name__}")
    result = options.query(
        spark,
        options.data_dir,
        **({"output": options.output} if options.output else {}),
    )
    if options.save:
        result = StoredTable(spark, options.save).write(result)
    result.show(options.show, truncate=False)
