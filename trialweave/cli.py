"""Command-line interface: ``trialweave list | run | stream | crawl | extract | expired``."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from trialweave.plans.assays import jobs as assays
from trialweave.plans.dashboard import jobs as dashboard
from trialweave.plans.lab import jobs as lab
from trialweave.plans.landing import jobs as landing
from trialweave.plans.landing.deliveries import describe_files
from trialweave.plans.slides import jobs as slides
from trialweave.plans.specimens import jobs as specimens
from trialweave.plans.subjects import jobs as subjects
from trialweave.session import build_session
from trialweave.sinks.exports import export_csv
from trialweave.sinks.keyed import RangeIndex
from trialweave.sinks.retention import Retention
from trialweave.sinks.versioned import VersionedTable
from trialweave.sources.database import Database
from trialweave.sources.filesystem import crawl
from trialweave.streaming import jobs as streams
from trialweave.workspace import temporary_steps


def _discover_jobs(*modules) -> dict[str, Callable]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


BATCH_JOBS = _discover_jobs(
    subjects, lab, specimens, dashboard, slides, landing, assays
)
STREAM_JOBS = _discover_jobs(streams)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    logging.basicConfig(level=logging.WARNING)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "job" in options:
        try:
            options.parameters = _parse_job_parameters(
                options.jobs[options.job], options.set
            )
        except ValueError as error:
            parser.error(str(error))
    options.command(options)


def _list(options: argparse.Namespace) -> None:
    for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(
                command,
                name,
                *[f"[{parameter}]" for parameter in _get_keyword_parameters(job)],
            )
            print("   ", inspect.getdoc(job).splitlines()[0])


def _run(options: argparse.Namespace) -> None:
    job = BATCH_JOBS[options.job]
    spark = build_session(options.master)
    with temporary_steps(spark):
        _output_result(job(spark, options.tables, **options.parameters), options)


def _stream(options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job]
    spark = build_session(options.master)
    stream = job(spark, options.arrivals, options.location, **options.parameters)
    retention = Retention.keeping(options.keep_versions, options.keep_minutes)
    stream.start(every=options.every, retention=retention).awaitTermination()


def _crawl(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    with temporary_steps(spark):
        _output_result(describe_files(crawl(spark, options.roots)), options)


def _extract(options: argparse.Namespace) -> None:
    jdbc_options = json.loads(options.connection.read_text())
    database = Database(jdbc_options.pop("url"), jdbc_options)
    spark = build_session(options.master)
    df = database.query(
        spark, options.sql, split_by=options.split_by, slices=options.slices
    )
    _output_result(df, options)


def _expired(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    retention = Retention(options.keep_versions, options.keep_minutes)
    for table_class in (VersionedTable, RangeIndex):
        for directory in table_class(spark, options.table).expired(retention):
            print(directory)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialweave")
    subparsers = parser.add_subparsers(required=True)
    list_cmd = subparsers.add_parser("list", help="list the jobs and their parameters")
    list_cmd.set_defaults(command=_list)

    run_cmd = subparsers.add_parser("run", help="run a batch job")
    run_cmd.set_defaults(command=_run, jobs=BATCH_JOBS)
    run_cmd.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run_cmd.add_argument(
        "--tables", required=True, help="the folder that holds the input tables"
    )

    stream_cmd = subparsers.add_parser(
        "stream", help="bring a stream's table up to date"
    )
    stream_cmd.set_defaults(command=_stream, jobs=STREAM_JOBS)
    stream_cmd.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream_cmd.add_argument(
        "--arrivals", required=True, help="holds a folder of new files per table"
    )
    stream_cmd.add_argument(
        "--location", required=True, help="where table and progress are kept"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    crawl_cmd = subparsers.add_parser(
        "crawl", help="list every file below one or more folders"
    )
    crawl_cmd.set_defaults(command=_crawl)
    crawl_cmd.add_argument("roots", nargs="+", help="absolute paths or URIs")

    extract_cmd = subparsers.add_parser("extract", help="run a query in a database")
    extract_cmd.set_defaults(command=_extract)
    extract_cmd.add_argument(
        "connection", type=Path, help="a JSON file of JDBC options, with the url"
    )
    extract_cmd.add_argument("sql", help="the query, in the database's own dialect")
    extract_cmd.add_argument(
        "--split-by", required=True, help="a number or date column of the result"
    )
    extract_cmd.add_argument(
        "--slices", type=int, default=8, help="the number of connections"
    )

    expired_cmd = subparsers.add_parser(
        "expired", help="list the folders that a table no longer needs"
    )
    expired_cmd.set_defaults(command=_expired, keep_versions=2)
    expired_cmd.add_argument(
        "table", help="the folder of a table that lives across runs"
    )

    for command in (stream_cmd, expired_cmd):
        command.add_argument(
            "--keep-versions", type=int, help="how many versions stay, at least 2"
        )
        command.add_argument(
            "--keep-minutes",
            type=float,
            default=60,
            help="how long a superseded version stays",
        )
    for command in (run_cmd, stream_cmd, crawl_cmd, extract_cmd, expired_cmd):
        command.add_argument("--master", help="the Spark master, such as 'local[8]'")
    for command in (run_cmd, crawl_cmd, extract_cmd):
        command.add_argument(
            "--result", help="a new folder for the result; default: show some rows"
        )
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for command in (run_cmd, stream_cmd):
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter of the job: text, a yyyy-mm-dd date, or JSON",
        )
    return parser


def _get_keyword_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind == param.KEYWORD_ONLY
    }


def _parse_job_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    keyword_params = _get_keyword_parameters(job)
    values = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in keyword_params:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        is_string_param = keyword_params[name].annotation in (str, str | None)
        try:
            values[name] = text if is_string_param else _parse_value(text)
        except ValueError as error:
            raise ValueError(f"{name} must be a date or JSON, not {text}") from error
    missing_params = [
        name
        for name, param in keyword_params.items()
        if param.default is param.empty and name not in values
    ]
    if missing_params:
        raise ValueError(f"{job.__name__} needs --set for {', '.join(missing_params)}")
    return values


def _parse_value(text: str) -> object:
    def parse_if_date(value: object) -> object:
        is_date = isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
        return date.fromisoformat(value) if is_date else value

    if isinstance(parsed := parse_if_date(text), date):
        return parsed
    value = json.loads(text)
    return [parse_if_date(item) for item in value] if isinstance(value, list) else value


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.result is None:
        result.show()
    elif options.format == "csv":
        export_csv(result, options.result)
    else:
        result.write.parquet(options.result)
