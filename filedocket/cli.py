"""Command-line interface. Each job is exposed as a subcommand, with its keyword arguments as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from filedocket.jobs import JOBS
from filedocket.plans.selection.publishing import publish_changes, publish_feed
from filedocket.session import build_session
from filedocket.sinks.table import Table
from filedocket.sources import Location, Naming, OverlaySource, open_source

_ARGUMENT_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Exit with status 2 on an invalid feed, setting or schema."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ValueError as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with the scheduled commands and one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="filedocket", description="Decide which uploaded files to load next."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    command = _add_command(subparsers, "publish", publish_feed)
    command.add_argument("output", help="the folder in which to publish the manifest")
    command.set_defaults(run=_publish, job=publish_feed)

    command = _add_command(subparsers, "publish_changes", publish_changes)
    command.add_argument(
        "output",
        help="the folder that holds the manifest, the snapshot and the baseline",
    )
    command.set_defaults(run=_publish, job=publish_changes)

    command = subparsers.add_parser(
        "unused_folders", help="Print the folders that stored tables no longer need."
    )
    command.add_argument(
        "tables", nargs="+", metavar="TABLE", help="the folder of a stored table"
    )
    command.set_defaults(run=_print_unused_folders)

    for job in JOBS:
        command = _add_command(subparsers, job.__name__, job)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result as a table instead of showing it",
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
        command.set_defaults(run=_run_job, job=job)
    return parser


def _publish(arguments: argparse.Namespace) -> None:
    """Publish a manifest. Only the end status, if any, is written to stdout."""
    options = _get_option_values(arguments.job, arguments)
    spark = build_session()
    arguments.job(
        spark,
        _resolve_location(spark, arguments),
        arguments.output,
        notify=print,
        **options,
    )


def _print_unused_folders(arguments: argparse.Namespace) -> None:
    spark = build_session()
    for table in arguments.tables:
        for path in Table(spark, table).unused_folders():
            print(path)


def _run_job(arguments: argparse.Namespace) -> None:
    options = _get_option_values(arguments.job, arguments)
    spark = build_session()
    result_df = arguments.job(spark, _resolve_location(spark, arguments), **options)
    if arguments.save:
        Table(spark, arguments.save).replace(result_df)
    else:
        result_df.show(arguments.show, truncate=False)


def _resolve_location(spark: SparkSession, arguments: argparse.Namespace) -> Location:
    if "overlay" not in arguments:
        return arguments.location
    naming = Naming.of_session(spark, arguments.table, arguments.column)
    source = open_source(
        spark, arguments.location, naming, connections=arguments.connections
    )
    return OverlaySource(source, arguments.overlay) if arguments.overlay else source


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    if inspect.signature(job).parameters["location"].annotation == Location:
        command.add_argument(
            "location",
            help="a folder of Parquet tables, catalog:<database>, or a jdbc: address",
        )
        command.add_argument(
            "--overlay",
            metavar="FOLDER",
            help="prefer the tables that jobs have stored here",
        )
        mapping_kwargs = {"metavar": "OURS=THEIRS", "action": "append", "default": []}
        command.add_argument(
            "--table",
            help="such as archive_listing=archive.files; may be repeated",
            **mapping_kwargs,
        )
        command.add_argument(
            "--column",
            help="such as listing.file_key=KEY; may be repeated",
            **mapping_kwargs,
        )
        command.add_argument(
            "--connections", type=int, help="to a jdbc: address, per table; default: 8"
        )
    else:
        command.add_argument("location", help="the folder to read")
    _add_options(command, job)
    return command


def _add_options(command: argparse.ArgumentParser, target: Callable) -> None:
    for name, option_type, default in _iter_options(target):
        flag = f"--{name.replace('_', '-')}"
        common_kwargs = {"default": default, "help": f"default: {default}"}
        if dataclasses.is_dataclass(option_type):
            _add_options(command, option_type)
        elif option_type is bool:
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif option_type in _ARGUMENT_TYPES:
            command.add_argument(
                flag, type=_ARGUMENT_TYPES[option_type], **common_kwargs
            )
        else:
            command.add_argument(flag, nargs="*", **common_kwargs)


def _get_option_values(target: Callable, arguments: argparse.Namespace) -> dict:
    return {
        name: (
            option_type(**_get_option_values(option_type, arguments))
            if dataclasses.is_dataclass(option_type)
            else getattr(arguments, name)
        )
        for name, option_type, _ in _iter_options(target)
    }


def _iter_options(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each optional parameter of a job or config dataclass."""
    for parameter in inspect.signature(target).parameters.values():
        option_type = parameter.annotation
        if isinstance(option_type, UnionType):
            option_type = next(
                member for member in get_args(option_type) if member is not NoneType
            )
        if (
            parameter.default is not parameter.empty
            and get_origin(option_type) is not Callable
        ):
            yield parameter.name, option_type, parameter.default
