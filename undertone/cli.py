"""CLI that exposes each query and command as a subcommand, with arguments derived from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from undertone.commands import batch, dashboard, streams
from undertone.queries import (
    audits,
    categories,
    cleaning,
    crawl,
    estimates,
    incremental,
    models,
    ondemand,
    pages,
    reports,
    scoring,
    sentiment,
    serving,
)
from undertone.session import build_session

_MODULES = (
    *(
        crawl,
        categories,
        cleaning,
        audits,
        sentiment,
        models,
        scoring,
        serving,
        ondemand,
    ),
    *(incremental, pages, reports, estimates, batch, streams, dashboard),
)


def discover_commands() -> dict[str, Callable]:
    """Return the public functions of the query and command modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "give an offset too, as in 2025-04-01T00:00+08:00"
        )
    return timestamp


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    converter = _instant if arg_type is datetime else arg_type
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is parameter.VAR_POSITIONAL:
        parser.add_argument(parameter.name, type=converter, nargs="*")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=converter, default=parameter.default, help="%(default)s"
        )


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("undertone")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in (offered or discover_commands()).items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_parameters(command):
            _add_argument(subparser, parameter)
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="else print this many rows"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected command from ``offered``, which defaults to ``discover_commands()``."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("undertone").setLevel(logging.INFO)
    command_args = []
    for parameter in _get_parameters(args.command):
        value = getattr(args, parameter.name)
        command_args += value if parameter.kind is parameter.VAR_POSITIONAL else [value]

    result = args.command(build_session(), *command_args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=40)
    elif result is not None:
        print(result)
