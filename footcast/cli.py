"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from footcast.functions.dates import DateSpan
from footcast.models.forest import ForestSettings
from footcast.plans import (
    analysis,
    backtests,
    demand_index,
    estimates,
    features,
    forecasts,
    full_run,
    ingest,
    modelling,
    quality,
    reports,
    samples,
    streams,
    updates,
)
from footcast.session import build_session
from footcast.sources.csv_files import write_csv
from footcast.sources.storage import require_no_path_overlap

_JOB_MODULES = (
    ingest,
    quality,
    features,
    updates,
    modelling,
    full_run,
    forecasts,
    backtests,
    reports,
    analysis,
    estimates,
    demand_index,
    samples,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag)
    else:
        arg_type = DateSpan.parse if isinstance(default, DateSpan) else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "footcast", description="Visitor demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            is_forest_settings = parameter.annotation is ForestSettings
            for option in fields(ForestSettings) if is_forest_settings else [parameter]:
                _add_option(subparser, option.name, option.default)
        subparser.add_argument(
            "--result-csv", help="write the whole result here, not a preview"
        )
    return parser


def _build_job_arguments(job: Callable, options: dict) -> dict:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is ForestSettings:
            return ForestSettings(
                *[options[field.name] for field in fields(ForestSettings)]
            )
        return options[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and show or save its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footcast").setLevel(logging.INFO)
    spark, job = build_session(), JOBS[options.job]
    job_kwargs = _build_job_arguments(job, vars(options))
    if options.result_csv:
        paths = [
            path
            for name, path in job_kwargs.items()
            if name.endswith(("_dir", "_path"))
        ]
        require_no_path_overlap(spark, options.result_csv, *filter(None, paths))
        write_csv(job(spark, **job_kwargs), options.result_csv)
    else:
        job(spark, **job_kwargs).show(truncate=False)
