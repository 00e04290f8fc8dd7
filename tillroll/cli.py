"""Command-line interface: ``python -m tillroll list | run | follow | compact``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tillroll import catalog
from tillroll.session import build_session
from tillroll.sources.stored import FORMATS
from tillroll.sources.table import Table

Job = Callable[..., DataFrame]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_spark_options(parser: argparse.ArgumentParser) -> None:
    _add_key_value_option(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    _add_spark_options(parser)
    _add_key_value_option(
        parser, "--set", "a job parameter; write numbers and lists as JSON"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format for --save"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail sales analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")
    run = subparsers.add_parser("run", help="run a job on a data folder")
    run.add_argument("job")
    run.add_argument("folder", metavar="DATA_DIR")
    run.add_argument("--out", help="where a job that writes tables keeps them")
    follow = subparsers.add_parser(
        "follow", help="process the files that have landed, then stop"
    )
    follow.add_argument("job")
    follow.add_argument("folder", metavar="INBOX")
    follow.add_argument(
        "--out", required=True, help="where the tables and checkpoints are kept"
    )
    compact = subparsers.add_parser(
        "compact", help="merge a table's files and list obsolete ones"
    )
    compact.add_argument("table", metavar="TABLE_DIR")
    _add_job_options(run)
    _add_job_options(follow)
    _add_spark_options(compact)
    return parser


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _print_jobs(command: str, jobs: Mapping[str, Job]) -> None:
    for name, job in jobs.items():
        options = (
            (
                key
                if option.default is option.empty
                else f"{key}={json.dumps(option.default)}"
            )
            for key, option in _get_job_options(job).items()
        )
        print(command, name, *options)
        print("   ", inspect.getdoc(job).splitlines()[0])


def _parse_job_arguments(job: Job, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Parse values as JSON, except for string parameters, so item code 123 stays a string."""
    options = _get_job_options(job)
    job_kwargs = {}
    for name, text in raw_args.items():
        if name not in options:
            raise ValueError(
                f"no parameter {name}; it takes: {', '.join(options) or 'none'}"
            )
        try:
            is_string = options[name].annotation in (str, str | None)
            job_kwargs[name] = text if is_string else json.loads(text)
        except json.JSONDecodeError:
            raise ValueError(f"{name} needs a JSON value, got {text!r}") from None
    for name, option in options.items():
        if option.default is option.empty and name not in job_kwargs:
            raise ValueError(f"needs --set {name}=VALUE")
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the command in ``argv``, which defaults to the process arguments.

    If ``jobs`` is given, it replaces the jobs from the catalog.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs_by_command = {
        "run": jobs or catalog.get_jobs(),
        "follow": {} if jobs else catalog.get_streaming_jobs(),
    }
    if args.command == "list":
        for command, jobs in jobs_by_command.items():
            _print_jobs(command, jobs)
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    if args.command == "compact":
        table = Table(build_session(args.master, dict(args.conf)), args.table)
        print(*table.compact().obsolete_paths, sep="\n")
        return

    job = jobs_by_command[args.command].get(args.job)
    if job is None:
        parser.error(
            f"nothing to {args.command} under the name {args.job}; see 'tillroll list'"
        )
    raw_args = dict(args.set) | ({"out_dir": args.out} if args.out else {})
    try:
        job_kwargs = _parse_job_arguments(job, raw_args)
    except ValueError as error:
        parser.error(f"{args.job}: {error}")

    result_df = job(
        build_session(args.master, dict(args.conf)), args.folder, **job_kwargs
    )
    if args.save:
        result_df.write.format(args.format).option("header", True).save(args.save)
    else:
        result_df.show(args.show, truncate=60)
