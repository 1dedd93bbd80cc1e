"""Command-line interface. Each query is a subcommand, with an option for each of its parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from formline.config import TARGETS, FeatureConfig
from formline.models.boosting import BASE_SETTINGS, BoostingSettings
from formline.operators.checks import InputError
from formline.plans.assessment import read_best_settings
from formline.queries import (
    collection,
    entries,
    experiments,
    features,
    forecasters,
    models,
    streams,
)
from formline.session import build_session
from formline.sources import files
from formline.sources.versions import publish

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    collection,
    entries,
    features,
    models,
    forecasters,
    experiments,
    streams,
)

_CLI_OPTIONS = {
    "from_files": {
        "action": "store_true",
        "help": "read the plain files below the data folder instead of a table",
    },
    "features": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the feature columns to keep",
    },
    "trials": {"type": int, "help": "how many settings to try"},
    "model_dir": {
        "metavar": "DIR",
        "help": "the output folder of a job that saved a model",
    },
    "matrix_dir": {
        "metavar": "DIR",
        "help": "start from the model matrix in this output folder",
    },
    "model_name": {
        "metavar": "NAME",
        "help": "the forecaster name to log the scores under",
    },
    "champion": {
        "metavar": "NAME",
        "help": "the forecaster to compare the others with",
    },
    "experiment": {"metavar": "NAME", "help": "the experiment to record the run in"},
    "evaluation": {
        "choices": list(models.EVALUATIONS),
        "help": "the evaluation to run",
    },
    "background_rows": {
        "type": int,
        "metavar": "ROWS",
        "help": "how many training rows to explain against",
    },
    "map_dirs": {
        "nargs": 2,
        "metavar": ("ISOTONIC", "SIGMOID"),
        "help": "the output folders of both calibrations",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "metavar": "ISO_TIME",
        "help": "the time to stamp on run documents",
    },
}


def discover_commands(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = QUERY_MODULES
) -> int:
    """Run one query, show its first rows and return the exit code."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formline").setLevel(logging.INFO)
    spark = build_session()
    try:
        if not files.exists(spark, args.data):
            raise InputError(f"there is no data folder {args.data}")
        query_kwargs = _build_query_kwargs(spark, args)
        result = args.query(spark, args.data, **query_kwargs)
    except InputError as error:
        print(f"formline: {error}", file=sys.stderr)
        return 1
    if args.output and "output" not in query_kwargs:
        result = publish(result, args.output, "result")
    result.show(args.show)
    return 0


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formline", description="Run one job over a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in discover_commands(modules).items():
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), query
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, query: Query) -> None:
    params = inspect.signature(query).parameters
    parser.set_defaults(query=query)
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--output",
        required="output" in params,
        metavar="DIR",
        help="the folder to write to",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    for name, option in _CLI_OPTIONS.items():
        if name in params:
            parser.add_argument(
                _to_cli_flag(name), default=params[name].default, **option
            )
    if "config" in params:
        defaults = params["config"].default
        group = parser.add_argument_group("years, target and goings")
        group.add_argument(
            "--start-year",
            type=int,
            help=f"first year to load; default {defaults.start_year}",
        )
        group.add_argument(
            "--end-year",
            type=int,
            help=f"first year not to load; default {defaults.end_year}",
        )
        group.add_argument(
            "--test-year",
            type=int,
            help=f"the year held out; default {defaults.test_year}",
        )
        group.add_argument(
            "--target",
            choices=TARGETS,
            help=f"what label 1 means; default {defaults.target}",
        )
        group.add_argument(
            "--bad-goings",
            nargs="+",
            metavar="GOING",
            help=f"default {' '.join(defaults.bad_goings)}",
        )
    if "settings" in params:
        boosting_group = parser.add_argument_group("boosting")
        boosting_group.add_argument(
            "--tuned",
            metavar="DIR",
            help="use the best settings in this output of a search",
        )
        for field in fields(BoostingSettings):
            default = getattr(params["settings"].default or BASE_SETTINGS, field.name)
            boosting_group.add_argument(
                _to_cli_flag(field.name), type=field.type, help=f"default {default}"
            )


def _build_query_kwargs(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    """Build the query's keyword arguments from the parsed CLI arguments."""

    def get_overrides(config_cls: type) -> dict[str, object]:
        return {
            field.name: value
            for field in fields(config_cls)
            if (value := getattr(args, field.name)) is not None
        }

    params = inspect.signature(args.query).parameters
    query_kwargs = {
        name: getattr(args, name)
        for name in ("output", *_CLI_OPTIONS)
        if name in params
    }
    if "config" in params:
        query_kwargs["config"] = replace(
            params["config"].default, **get_overrides(FeatureConfig)
        )
    if "settings" in params and (args.tuned or get_overrides(BoostingSettings)):
        initial_settings = (
            read_best_settings(spark, args.tuned)
            if args.tuned
            else params["settings"].default
        )
        query_kwargs["settings"] = replace(
            initial_settings or BASE_SETTINGS, **get_overrides(BoostingSettings)
        )
    return query_kwargs


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
