"""Command-line interface. Each job is a subcommand whose options are its keyword-only parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import HoldfastError
from holdfast.functions.expressions import literal_dataframe
from holdfast.jobs import JOBS, Job
from holdfast.session import build_session
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore
from holdfast.warehouse import Warehouse


def _query_warehouse(
    spark: SparkSession, data_dir: str, *, query: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables and views published in the data directory."""
    Warehouse(ResultStore(spark, data_dir), settings.spec).register_views(prefix="")
    return spark.sql(query)


def _read_result(spark: SparkSession, data_dir: str, *, name: str) -> DataFrame:
    """Show a table or report, such as reports/summary, that a job wrote to the data directory."""
    return ResultStore(spark, data_dir).read(name)


def _compact_production_table(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact all updates into the production table and list the superseded directories that can be deleted."""
    table = Warehouse(ResultStore(spark, data_dir), settings.spec).table
    table.compact()
    return literal_dataframe(spark, zip(table.superseded()), superseded_folder="string")


COMMANDS: dict[str, Job] = {
    **JOBS,
    "sql": _query_warehouse,
    "result": _read_result,
    "compact": _compact_production_table,
}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        option_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if option_type is Settings:
            subparser.add_argument(
                flag,
                metavar="FILE",
                help="a JSON or YAML file that overrides the default settings",
            )
        elif option_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif option_type in (str, int, float):
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            )
            subparser.add_argument(
                flag, type=option_type, required=required, help=help_text
            )


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Subscriber retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data-dir",
            default=".",
            help="the folder with the input tables; default: .",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            default=None,
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print; default: 20",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> int:
    """Run one of ``jobs``. On a ``HoldfastError``, print the message without a traceback and return exit code 1."""
    options = vars(build_parser(jobs).parse_args(argv))
    command, data_dir, save_path, show_rows = (
        options.pop(name) for name in ("command", "data_dir", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        if "settings" in options:
            options["settings"] = Settings.from_file(options["settings"])
        spark = SparkSession.getActiveSession() or build_session()
        result_df = jobs[command](spark, data_dir, **options)
    except HoldfastError as error:
        print(f"holdfast {command}: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=200)
    return 0
