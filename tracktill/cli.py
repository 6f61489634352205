"""Command-line interface that exposes every report, job, model and stream as a subcommand."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracktill.session import build_session
from tracktill.sources.store import Store
from tracktill.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

COMMAND_PACKAGES = ("plans", "jobs", "models", "streaming", "lookups")

# Every command accepts --output, whether or not its function has an output parameter.
COMMON_PARAMETERS = ("spark", "source", "output")


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with the signature ``(spark, source, ...)``, keyed by name."""
    commands = {}
    for package_name in COMMAND_PACKAGES:
        package = importlib.import_module(f"tracktill.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for function in filter(inspect.isfunction, vars(module).values()):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module_info.name and leading_params == [
                    "spark",
                    "source",
                ]:
                    commands[function.__name__] = function
    return commands


def _get_value_parser(annotation) -> Callable[[str], object]:
    """Return a parser for a type: dates are ISO, lists are comma-separated, ``none`` is None."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return lambda text: (
            None if text == "none" else _get_value_parser(type_args[0])(text)
        )
    if origin is not None:
        return lambda text: [
            _get_value_parser(type_args[0])(item) for item in text.split(",")
        ]
    return date.fromisoformat if annotation is date else annotation


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in COMMON_PARAMETERS
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tracktill", description="Music store analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(function=function)
        input_group = command.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--input", help="folder of exports")
        input_group.add_argument(
            "--input-load", help="output folder of store_database_load"
        )
        input_group.add_argument(
            "--input-database", help="database published by store_database_load"
        )
        command.add_argument(
            "--input-format", choices=["parquet", "orc"], default="parquet"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="for streams (default: all new)"
        )
        command.add_argument(
            "--thin-copies", action="store_true", help="for streams of copies"
        )
        command.add_argument(
            "--collation", help="such as UNICODE_CI_AI (default: exact text)"
        )
        command.add_argument(
            "--output", help="folder to save in; otherwise rows are only shown"
        )
        command.add_argument(
            "--show", type=int, help="rows to print (default: 30, unless saving)"
        )
        command.add_argument("--local-cores", type=int, help="run on this machine")
        for parameter in _get_command_parameters(function):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_value_parser(parameter.annotation),
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected command and save its result if requested, unless it writes its own tables."""
    if options.input:
        store = Store.from_folder(
            spark, options.input, options.input_format, options.files_per_batch
        )
    elif options.input_load:
        store = Store.from_load(spark, options.input_load)
    else:
        store = Store.from_catalog(spark, options.input_database)
    if options.thin_copies:
        store = store.thinning_copies()
    if options.collation:
        store = store.collated(options.collation)
    function = options.function
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_command_parameters(function)
    }
    if "output" in inspect.signature(function).parameters:
        return function(spark, store, output=options.output, **kwargs)
    result_df = function(spark, store, **kwargs)
    if not options.output:
        return result_df
    output_table = StoredTable(spark, f"{options.output}/{function.__name__}")
    output_table.replace(result_df)
    return output_table.read()


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tracktill").setLevel(logging.INFO)
    result_df = run(build_session(options.local_cores), options)
    if options.output:
        log.info("Saved in %s", options.output)
    if options.show or not options.output:
        result_df.show(options.show or 30, truncate=40)
