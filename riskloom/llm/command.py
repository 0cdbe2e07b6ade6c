"""Command-line runner for corpus queries."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import build_session
from riskloom.sources.tables import write_new_table
from riskloom.sources.workspace import scratch_scope

Query = Callable[[SparkSession, str], DataFrame]


def run_command(
    program: str, queries: Sequence[Query], argv: Sequence[str] | None = None
) -> None:
    """Run the query selected on the command line, write its result and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(program)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in queries:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session(f"{program} {args.query.__name__}")
    with scratch_scope(spark):
        write_new_table(args.query(spark, args.data), args.output)
