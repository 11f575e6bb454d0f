"""The options of each job."""

import shlex
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from rollcall.catalog import discover_queries
from rollcall.cli import commands
from rollcall.plans.settings import DEFAULTS
from rollcall.reports.standard import RECENT_CUTOFF
from rollcall.sources.folders import RUN_FOLDER_GLOB
from rollcall.store.aggregate import ID_BOUND, MAX_FILES

_DESCRIPTION = """Crawl, store, classify and report on account profiles.
Options can also be kept in a file and passed as @FILE."""

_URL_HELP = "the service's address, with {ids} where the ids go"
_CREDENTIALS_HELP = "file with one Authorization value per slot and line"
_DATA_HELP = "the folder of <table>.parquet"
_REPORT_HELP = "a new folder for all rows of the printed tables"

AddJob = Callable[..., ArgumentParser]


class _ArgFileParser(ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _add_key_value_option(job: ArgumentParser, option: str, purpose: str) -> None:
    job.add_argument(
        option,
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=purpose,
    )


def _add_range_args(job: ArgumentParser, required: bool = True) -> None:
    bound = {"type": int, "required": required, "default": 0}
    job.add_argument("--start-id", **bound, help="the first id")
    job.add_argument("--id-count", **bound, help="the last id is start-id + id-count")


def _add_service_args(job: ArgumentParser, recordings: bool = True) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help=_URL_HELP)
    if recordings:
        source.add_argument("--recorded", help="replay this table of calls instead")
        job.add_argument(
            "--run-id", type=int, help="default: the start time in milliseconds"
        )
    job.add_argument("--credentials", help=_CREDENTIALS_HELP)
    job.add_argument("--backoff-s", type=int, help="the wait before the first retry")
    job.add_argument(
        "--max-retries", type=int, help="retries before a request is given up"
    )
    job.set_defaults(recorded=None, **DEFAULTS)


def _add_batch_args(job: ArgumentParser) -> None:
    job.add_argument(
        "--state", required=True, help="the folder that records the progress"
    )
    job.add_argument(
        "--batch-size", type=int, default=DEFAULTS["batch_size"], help="ids per batch"
    )
    job.add_argument(
        "--batches-per-save", type=int, default=1, help="batches fetched in one job"
    )
    job.add_argument("--stop-after", type=int, help="stop after this many batches")


def _add_source_arg(job: ArgumentParser) -> None:
    job.add_argument(
        "--source", default=RUN_FOLDER_GLOB, help="profile folders, as a glob"
    )


def _add_now_arg(job: ArgumentParser) -> None:
    job.add_argument("--now", type=int, help="judge idleness as of this epoch second")


def _crawl_jobs(add: AddJob) -> None:
    job = add(commands.ingest_range)
    _add_range_args(job)
    _add_service_args(job)
    _add_batch_args(job)

    job = add(commands.ingest_list)
    job.add_argument(
        "--ids", required=True, help="the list: a text file or a folder of them"
    )
    _add_range_args(job, required=False)
    _add_service_args(job)
    _add_batch_args(job)

    job = add(commands.crawl)
    job.add_argument("--data", required=True, help=_DATA_HELP)
    job.add_argument("--url", help=_URL_HELP)
    job.add_argument("--credentials", help=_CREDENTIALS_HELP)
    job.add_argument(
        "--report", help=f"{_REPORT_HELP}; with --url, by default below --output"
    )


def _gap_jobs(add: AddJob) -> None:
    gap_list = add(commands.gap_list)
    repair = add(commands.repair)
    for job in (gap_list, repair):
        _add_range_args(job)
        _add_source_arg(job)
        job.add_argument(
            "--files", type=int, default=1, help="files of the written list"
        )
    _add_service_args(repair, recordings=False)


def _table_jobs(add: AddJob) -> None:
    aggregate = add(commands.aggregate)
    classify = add(commands.classify)
    for job in (aggregate, classify):
        _add_source_arg(job)
        job.add_argument(
            "--max-files", type=int, default=MAX_FILES, help="one task writes each"
        )
    aggregate.add_argument(
        "--id-bound", type=int, default=ID_BOUND, help="keep the ids below this"
    )
    _add_now_arg(classify)

    job = add(commands.follow)
    job.add_argument("stream", choices=commands.STREAMS)
    job.add_argument(
        "--source", required=True, help="the folder or glob in which files arrive"
    )
    job.add_argument(
        "--every", help="keep running, as in '1 minute'; default: catch up and stop"
    )
    job.add_argument(
        "--runs", help="the table of runs against which run-progress is shown"
    )
    job.add_argument("--report", help=_REPORT_HELP)
    _add_now_arg(job)


def _report_jobs(add: AddJob) -> None:
    reports = add(commands.reports, prints=True)
    sql = add(commands.sql, prints=True)
    for job in (reports, sql):
        _add_source_arg(job)
        job.add_argument(
            "--classified", required=True, help="the folder that classify wrote"
        )
        job.add_argument(
            "--cities", help="a table of codes and titles; default: ten large cities"
        )
    reports.add_argument("--first-name", required=True, help="for the namesake report")
    reports.add_argument("--last-name", required=True, help="for the namesake report")
    reports.add_argument(
        "--cutoff",
        type=int,
        default=RECENT_CUTOFF,
        help="visits are recent from this epoch second",
    )
    sql.add_argument(
        "statement", help="the query; :KEY stands for the value of an --arg"
    )
    _add_key_value_option(sql, "--arg", "a named parameter, which is never read as SQL")

    job = add(commands.query, prints=True)
    job.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    job.add_argument("--data", required=True, help=_DATA_HELP)


def build_parser() -> ArgumentParser:
    """A parser whose result holds the job's function as ``command``."""
    parser = _ArgFileParser(
        prog="rollcall", description=_DESCRIPTION, fromfile_prefix_chars="@"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(command: Callable[..., None], prints: bool = False) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        job = jobs.add_parser(name, help=command.__doc__, description=command.__doc__)
        job.add_argument("--output", required=not prints, help="the folder to write to")
        _add_key_value_option(job, "--conf", "a Spark setting")
        job.set_defaults(command=command)
        return job

    for add_jobs in (_crawl_jobs, _gap_jobs, _table_jobs, _report_jobs):
        add_jobs(add)
    return parser
