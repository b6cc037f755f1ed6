"""Command-line interface: `python -m jobledger JOB --data-dir FOLDER [options]`.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from jobledger.jobs import Job, all_jobs
from jobledger.session import build_session
from jobledger.sources.tables import VersionedFolder

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _get_keyword_params(job: Job) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return (
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    )


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a flag if the parameter's type can be parsed from a string. `out_dir` is always a required flag."""
    flag = "--" + name.replace("_", "-")
    supported_types = [
        arg_type
        for arg_type in typing.get_args(annotation) or [annotation]
        if arg_type in _CONVERTERS
    ]
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif name == "out_dir":
        parser.add_argument(
            flag, required=True, help="folder for the job's outputs; reuse it to resume"
        )
    elif supported_types:
        help_text = None if default is None else "default: %(default).60s"
        parser.add_argument(
            flag, type=_CONVERTERS[supported_types[0]], default=default, help=help_text
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Settings dataclasses get a flag per field, e.g. `--site-base-url`."""
    parser = argparse.ArgumentParser(
        prog="jobledger", description="Spark jobs over captured job-board pages."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the job's result here instead of showing its first rows",
        )
        subparser.add_argument(
            "--master", help="Spark master, when not started by spark-submit"
        )
        for param in _get_keyword_params(job):
            if dataclasses.is_dataclass(param.default):
                for field, value in dataclasses.asdict(param.default).items():
                    _add_flag(subparser, f"{param.name}_{field}", type(value), value)
            else:
                _add_flag(subparser, param.name, param.annotation, param.default)
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Convert parsed CLI arguments to the job's keyword arguments."""
    kwargs = {}
    for param in _get_keyword_params(args.job):
        if dataclasses.is_dataclass(param.default):
            flags = {
                field: f"{param.name}_{field}"
                for field in dataclasses.asdict(param.default)
            }
            overrides = {
                field: getattr(args, flag)
                for field, flag in flags.items()
                if flag in args
            }
            kwargs[param.name] = dataclasses.replace(param.default, **overrides)
        elif param.name in args:
            kwargs[param.name] = getattr(args, param.name)
    return kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected on the command line. `jobs` defaults to `all_jobs()`."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobledger").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = args.job(spark, args.data_dir, **build_job_kwargs(args))
    if args.result_dir:
        print(VersionedFolder(spark, args.result_dir).commit(result.write.parquet))
    else:
        result.show(truncate=40)
