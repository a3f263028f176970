"""Run any job from the command line: ``python -m edgewarden <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from edgewarden.jobs import all_jobs
from edgewarden.session import build_session
from edgewarden.sources.versions import publish


class _TablePath(str):
    """Marker type for a Parquet path passed to a DataFrame-typed option."""


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type is DataFrame:
        kwargs = {"type": _TablePath, "metavar": "PARQUET_PATH"}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "*"}
    else:
        kwargs = {"type": param_type}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgewarden", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-to", help="publish the result here instead of showing it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is inspect.Parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse arguments, then start Spark and run a job from ``jobs`` (default: all graph jobs)."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, data_dir, save_to = (
        options.pop(key) for key in ("job", "data_dir", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("edgewarden").setLevel(logging.INFO)

    spark = build_session(f"edgewarden {job_name}")
    for option, value in options.items():
        if isinstance(value, _TablePath):
            options[option] = spark.read.parquet(str(value))
    result = jobs[job_name](spark, data_dir, **options)
    if save_to:
        publish(result, save_to)
    else:
        result.show(truncate=60)
