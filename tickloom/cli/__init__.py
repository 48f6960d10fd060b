"""The ``tickloom`` CLI: manage the bar service or run a plan on a data directory."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.commands import COMMANDS
from tickloom.cli.options import add_options, call_with_options
from tickloom.plans.catalog import PLANS
from tickloom.session import build_session
from tickloom.streaming.service import BarService, ServiceConfig


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)

    result_df = options.runner(build_session(options.master), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=100, help="without --output, the rows to print"
    )

    parser = ArgumentParser(
        prog="tickloom", description="Market trade analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = commands.add_parser(
            name, parents=[common], **_get_help_texts(command)
        )
        add_options(subparser, ServiceConfig)
        add_options(subparser, command, skip=1)
        subparser.set_defaults(runner=_run_command, action=command)

    plans = commands.add_parser("run", help="Run a plan over the datasets in a folder.")
    plans = plans.add_subparsers(required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        subparser = plans.add_parser(name, parents=[common], **_get_help_texts(plan))
        add_options(subparser, plan, skip=1)
        subparser.set_defaults(runner=_run_plan, action=plan)
    return parser


def _run_command(spark: SparkSession, options: Namespace) -> DataFrame | None:
    with BarService(spark, call_with_options(ServiceConfig, options)) as service:
        return call_with_options(options.action, options, service)


def _run_plan(spark: SparkSession, options: Namespace) -> DataFrame:
    return call_with_options(options.action, options, spark)


def _get_help_texts(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function)
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }
