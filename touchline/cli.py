"""CLI that exposes each job and query as a subcommand, with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from touchline.jobs import (
    curate,
    ingest,
    report,
    review,
    season_selection,
    sql,
    xml_tables,
)
from touchline.queries.catalogue import QUERIES
from touchline.scratch import scratch_scope
from touchline.session import build_session
from touchline.sources.csv_exports import read_without_schema

JOBS = {
    "select-seasons": season_selection.season_selection_report,
    "curate": curate.build_curated_tables,
    "report": report.league_report,
    "sql": sql.run_scripts,
    "import": ingest.import_exports,
    "profile": review.profile_curated,
    "read-csv": read_without_schema,
    "read-xml-table": xml_tables.read_xml_table,
}

_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    tuple[str, ...]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the built-in queries under ``query``."""
    parser = argparse.ArgumentParser(
        "touchline", description="Football league analytics on Spark."
    )
    subparsers = add_commands(parser, JOBS, "COMMAND")
    query = subparsers.add_parser(
        "query", help="Run a ready-made query over raw Parquet tables."
    )
    add_commands(query, QUERIES, "QUERY")
    return parser


def add_commands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable[..., DataFrame]],
    metavar: str,
):
    """Add a subcommand for each function and return the subparsers action.

    Each function must take a Spark session as its first argument.
    """
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for name, function in functions.items():
        _add_command(subparsers, name, function)
    return subparsers


def _get_parameters(function: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    _spark, *parameters = inspect.signature(function).parameters.values()
    return parameters


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in _get_parameters(function):
        if is_dataclass(parameter.annotation):
            for field in fields(parameter.annotation):
                _add_argument(parser, field.name, field.type, field.default)
        else:
            _add_argument(
                parser, parameter.name, parameter.annotation, parameter.default
            )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print without --save"
    )


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(arg_type, {})
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, default=default, help="default: %(default)s", **kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or save its result."""
    run(build_parser().parse_args(argv))


def run(args: argparse.Namespace) -> None:
    """Run a parsed command, output its result, then clean up its intermediate tables."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")

    def resolve_arg(name: str, arg_type: Any) -> Any:
        if is_dataclass(arg_type):
            return arg_type(
                **{f.name: resolve_arg(f.name, f.type) for f in fields(arg_type)}
            )
        value = getattr(args, name)
        return tuple(value) if isinstance(value, list) else value

    kwargs = {
        p.name: resolve_arg(p.name, p.annotation)
        for p in _get_parameters(args.function)
    }
    with scratch_scope():
        result = args.function(build_session(args.master), **kwargs)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.rows, truncate=60)
