"""Command-line interface. Options for each job or query are derived from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from pingloom import registry
from pingloom.session import build_session
from pingloom.sinks.datasets import write_dataset


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job or query."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    rows_to_show = options.pop("show")
    result_df = run(build_session(), **options)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus a ``query`` subcommand."""
    parser = argparse.ArgumentParser(
        prog="pingloom", description="Spark jobs for Internet measurement results."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in registry.get_jobs().items():
        _add_command(subparsers, name, job, rows_to_show=0).set_defaults(run=job)

    query_help = "Run a query over a folder of the standard tables."
    query_subparsers = subparsers.add_parser(
        "query", help=query_help, description=query_help
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in registry.get_queries().items():
        command = _add_command(query_subparsers, name, query, rows_to_show=20)
        command.add_argument(
            "--output", help="a folder in which to save the result as a Parquet dataset"
        )
        command.set_defaults(run=partial(_run_query, query))
    return parser


def _run_query(
    query: Callable, spark: SparkSession, output: str | None, **options: Any
) -> DataFrame:
    result_df = query(spark, **options)
    return write_dataset(result_df, output, query.__name__) if output else result_df


def _add_command(
    subparsers, name: str, function: Callable, rows_to_show: int
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_get_argument_kwargs(parameter)
        )
    command.add_argument(
        "--show",
        type=int,
        default=rows_to_show,
        metavar="ROWS",
        help="print this many result rows",
    )
    return command


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    is_optional = get_origin(param_type) is UnionType
    if is_optional:
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    if parameter.default is parameter.empty:
        kwargs = {"required": not is_optional}
    else:
        kwargs = {"default": parameter.default, "help": f"default: {parameter.default}"}
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return kwargs | {"nargs": "+", "type": get_args(param_type)[0]}
    return kwargs | {"type": date.fromisoformat if param_type is date else param_type}
