"""Command-line interface: `quayside --warehouse FOLDER <group> <command> [options]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cli.commands import COMMAND_REGISTRY
from quayside.scratch import frees_scratch, materialize
from quayside.session import build_session
from quayside.warehouse import Warehouse


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in `COMMAND_REGISTRY`."""
    parser = argparse.ArgumentParser(prog="quayside")
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument("--spark-master", help="leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print per report section"
    )
    group_parsers = parser.add_subparsers(required=True)
    for group, commands in COMMAND_REGISTRY.items():
        subparsers = group_parsers.add_parser(
            group, help=", ".join(commands)
        ).add_subparsers(required=True)
        for name, (handler, options) in commands.items():
            command_parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            command_parser.set_defaults(run=handler)
            for option, settings in options.items():
                command_parser.add_argument("--" + option.replace("_", "-"), **settings)
    return parser


@frees_scratch
def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report. Return exit code 1 if any check in the report failed."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.spark_master)
    result = args.run(Warehouse(spark, args.warehouse), args)
    report = {"result": result} if isinstance(result, DataFrame) else result or {}
    all_passed = True
    for title, section_df in report.items():
        if "passed" in section_df.columns:
            section_df = materialize(section_df)
            all_passed &= section_df.filter(~F.col("passed")).isEmpty()
        print(title)
        section_df.show(args.show, truncate=False)
    return 0 if all_passed else 1
