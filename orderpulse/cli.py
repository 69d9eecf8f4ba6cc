"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import collections.abc
import dataclasses
import datetime as dt
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from orderpulse.plans import (
    churn,
    estimates,
    evaluation,
    features,
    items,
    learning,
    ledger,
    panel,
    ratings,
    recommendations,
    risk,
    streams,
    tenants,
)
from orderpulse.session import build_session
from orderpulse.sources.scratch import scratch_scope
from orderpulse.sources.tables import InputFolder, OutputFolder

JOB_MODULES = (
    ledger,
    tenants,
    risk,
    churn,
    panel,
    features,
    ratings,
    recommendations,
    evaluation,
    items,
    estimates,
    learning,
    streams,
)

INPUT_OPTIONS = {
    "tables": 'paths of input tables that lie elsewhere, such as {"invoice_lines": "out/merged_lines"}',
    "columns": 'the own names of input columns, such as {"ratings": {"user_id": "shopper"}}',
}

_JSON = {"metavar": "JSON"}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function of a job module whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser for the ``job`` name, ``output_dir`` and the job's remaining arguments."""
    parser = argparse.ArgumentParser(
        prog="orderpulse", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument(
            "--output-dir", required=True, help="the folder for the job's tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output_dir"):
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
            if parameter.name == "data_dir":
                for option, help_text in INPUT_OPTIONS.items():
                    command.add_argument(
                        f"--input-{option}",
                        type=json.loads,
                        default={},
                        metavar="JSON",
                        help=help_text,
                    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. If the job does not write its own tables, write its result to a table named after it."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    if "data_dir" in options:
        input_overrides = {
            option: options.pop(f"input_{option}") for option in INPUT_OPTIONS
        }
        options["data_dir"] = InputFolder(options["data_dir"], **input_overrides)
    job = discover_jobs(modules)[name]
    spark = build_session(f"orderpulse {name}")
    with scratch_scope(spark):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, output_dir=output_dir, **options)
        else:
            result = OutputFolder(spark, output_dir).publish(
                name, job(spark, **options)
            )
        result.show()


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    arg_type = parameter.annotation
    origin = typing.get_origin(parameter.annotation)
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if dataclasses.is_dataclass(arg_type):
        return (
            options
            | {
                "type": lambda text: dataclasses.replace(
                    options["default"], **json.loads(text)
                )
            }
            | _JSON
        )
    if origin is collections.abc.Mapping:
        return options | {"type": json.loads} | _JSON
    if origin is collections.abc.Sequence:
        arg_type, options = typing.get_args(arg_type)[0], options | {"nargs": "+"}
    if isinstance(arg_type, UnionType):
        arg_type = typing.get_args(arg_type)[0]
    return options | {
        "type": dt.date.fromisoformat if arg_type is dt.date else arg_type
    }
