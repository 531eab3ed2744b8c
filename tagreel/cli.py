"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagreel import (
    discovery,
    jobs,
    models,
    published,
    quality,
    slots,
    streaming,
    timelines,
)
from tagreel.session import build_session
from tagreel.sources.settings import source_from_file, target_from_file
from tagreel.sources.sinks import ParquetSink, Sink
from tagreel.sources.storage import scratch_space
from tagreel.sources.tables import Source

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (
        jobs,
        published,
        quality,
        timelines,
        slots,
        discovery,
        models,
        streaming,
    )
    for name in package.__all__
}
SETTINGS_SUFFIX = ".toml"


def source(text: str) -> Source:
    """Parse a source argument: a Parquet folder, or a settings file describing the input tables."""
    return source_from_file(text) if text.endswith(SETTINGS_SUFFIX) else text


def target(text: str) -> Sink:
    """Parse a target argument: a Parquet table, or a settings file describing a database or search index."""
    return (
        target_from_file(text) if text.endswith(SETTINGS_SUFFIX) else ParquetSink(text)
    )


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


# Options that can't be inferred from the parameter's default value.
_OPTIONS = {
    "source": {
        "type": source,
        "required": True,
        "help": "a folder of Parquet tables, or a .toml settings file",
    },
    "output": {
        "required": True,
        "help": "the folder under which the job keeps its tables and reports",
    },
    "target": {
        "type": target,
        "help": "a Parquet table, or a database's or index's .toml (default: OUTPUT/cuts)",
    },
    "video_ids": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these videos",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "DAY",
        "default": (),
        "help": "only these UTC days",
    },
}
_ARG_PARSERS = {datetime: moment, timedelta: seconds}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "tagreel", description="Turn video recognition results into cuts and ad slots."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter, default in _get_job_parameters(job).items():
            settings = (
                dataclasses.asdict(default)
                if dataclasses.is_dataclass(default)
                else {parameter: default}
            )
            for setting, value in settings.items():
                subparser.add_argument(
                    f"--{setting.replace('_', '-')}",
                    **(_OPTIONS.get(setting) or _infer_option_kwargs(value)),
                )
        subparser.add_argument(
            "--result",
            help="write the rows that the job returns to this new Parquet table",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and clean up its intermediate tables. Preview the result if no output is written."""
    job, arg_values = JOBS[args.job], vars(args)
    job_kwargs = {
        parameter: (
            dataclasses.replace(
                default,
                **{
                    setting: arg_values[setting]
                    for setting in dataclasses.asdict(default)
                },
            )
            if dataclasses.is_dataclass(default)
            else arg_values[parameter]
        )
        for parameter, default in _get_job_parameters(job).items()
    }
    with scratch_space(spark):
        result = job(spark, **job_kwargs)
        if args.result:
            result.write.parquet(args.result)
        elif "output" not in job_kwargs:
            result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tagreel").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _get_job_parameters(job: Job) -> dict[str, object]:
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _infer_option_kwargs(default: object) -> dict[str, object]:
    is_multi_value = isinstance(default, tuple)
    value_type = type(default[0] if is_multi_value else default)
    parse = _ARG_PARSERS.get(value_type, value_type)
    kwargs = {
        "type": parse,
        "default": default,
        "metavar": parse.__name__.upper(),
        "help": f"(default: {default})",
    }
    return {**kwargs, "nargs": "+"} if is_multi_value else kwargs
