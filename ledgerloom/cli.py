"""Run any job or lookup from the command line. Function parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.catalog import JOBS, LOOKUPS
from ledgerloom.session import build_session
from ledgerloom.streaming.runtime import TriggerConfig

COMMANDS = {**JOBS, **LOOKUPS}


def build_parser(
    functions: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and lookup."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, function)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the command and print its result, limiting DataFrames to the first ``--show`` rows."""
    options = vars(build_parser(functions).parse_args(argv))
    name = options.pop("command")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = functions[name](build_session(f"ledgerloom {name}"), **options)
    if not isinstance(result, DataFrame):
        print(result)
    elif num_rows:
        result.show(num_rows, truncate=False)


def _add_options(subparser: argparse.ArgumentParser, function: Callable) -> None:
    _spark, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        default = parameter.default
        if annotation is TriggerConfig:
            subparser.add_argument(
                "--every",
                dest=parameter.name,
                type=TriggerConfig,
                default=default,
                metavar="INTERVAL",
                help="keep running, for example every '30 seconds'; otherwise catch up and end",
            )
        elif annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif default is parameter.empty:
            subparser.add_argument(flag, required=True)
        else:
            subparser.add_argument(
                flag,
                type=annotation if annotation in (int, float) else str,
                nargs="+" if annotation == Sequence[str] else None,
                default=default,
                help=None if default is None else "default: %(default)s",
            )
