"""CLI command handlers, one per job. Each handler's docstring is used as its help text."""

import time
from argparse import Namespace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, regexp_replace

from rollcall.catalog import discover_queries
from rollcall.errors import RunConfigError
from rollcall.gaps.missing import missing_ids, write_missing_ids
from rollcall.gaps.repair import refetch_from, repair_gaps, stored_ids
from rollcall.ingest.batched import BatchedIngest
from rollcall.ingest.cycle import crawl_and_count, read_crawl_state
from rollcall.ingest.fetch import Fetcher
from rollcall.ingest.lists import ListIngest
from rollcall.ingest.ranges import RangeIngest
from rollcall.ingest.record import CrawlStateReader
from rollcall.plans.lists import bad_lines, refused_runs
from rollcall.plans.settings import LIST, RANGE, require_runnable
from rollcall.reports.standard import all_reports
from rollcall.reports.views import large_cities, register_name_views, register_views
from rollcall.schemas import CITY, CLASSIFIED_PROFILE, CRAWL_RUN, RESPONSE
from rollcall.sources.folders import read_folders
from rollcall.sources.id_lists import read_id_list
from rollcall.sources.recorded import RecordedService
from rollcall.sources.service import HttpService, ProfileService, read_credentials
from rollcall.sources.storage import Storage, write_new
from rollcall.sources.tables import Tables
from rollcall.store.aggregate import aggregate_run_folders
from rollcall.store.classify import write_classified
from rollcall.streaming.job import StreamJob
from rollcall.streaming.monitors import (
    FailureSessionMonitor,
    FetchHealthMonitor,
    RunProgressMonitor,
)
from rollcall.streaming.profiles import (
    ProfileClassificationJob,
    CurrentProfilesJob,
    ProfileIngestionJob,
)

# Maximum number of rows to print. Use --output or --report to save the full result.
_MAX_DISPLAY_ROWS = 200

STREAMS = {
    "landing": ProfileIngestionJob,
    "classification": ProfileClassificationJob,
    "current-profiles": CurrentProfilesJob,
    "fetch-health": FetchHealthMonitor,
    "run-progress": RunProgressMonitor,
    "failure-spells": FailureSessionMonitor,
}


def _build_run_df(
    spark: SparkSession,
    settings: Namespace,
    kind: str,
    slots: int = 1,
    begun: Row | None = None,
) -> DataFrame:
    """Build a single-row run DataFrame from the settings, raising if the run is invalid.

    A resumed run (``begun``) keeps its original start time, and its id unless one is provided.
    """
    started_ms = begun.started_ms if begun else time.time_ns() // 1_000_000
    overrides = {
        name: value for name, value in vars(settings).items() if value is not None
    }
    run = {"run_id": begun.run_id if begun else started_ms, **overrides, "slots": slots}
    run.update(kind=kind, state="pending", started_ms=started_ms)
    runs = spark.createDataFrame(
        [[run.get(name) for name in CRAWL_RUN.names]], CRAWL_RUN
    )
    require_runnable(runs)
    return runs


def _service(spark: SparkSession, settings: Namespace) -> tuple[ProfileService, int]:
    """Return the profile service to fetch from and its slot count."""
    if settings.recorded:
        return RecordedService(read_folders(spark, [settings.recorded], RESPONSE)), 1
    credentials = read_credentials(settings.credentials)
    return HttpService(settings.url, credentials), len(credentials)


def _now(settings: Namespace) -> int:
    return int(time.time()) if settings.now is None else settings.now


def _read_users_and_classified(
    spark: SparkSession, settings: Namespace
) -> tuple[DataFrame, DataFrame]:
    classified = read_folders(spark, [settings.classified], CLASSIFIED_PROFILE)
    return read_folders(spark, [settings.source]), classified


def _load_cities(spark: SparkSession, settings: Namespace) -> DataFrame:
    return (
        read_folders(spark, [settings.cities], CITY)
        if settings.cities
        else large_cities(spark)
    )


def _get_stream_status(job: StreamJob, settings: Namespace) -> DataFrame | None:
    """Return a streaming job's status with the most urgent rows first, or None if unavailable."""
    match job:
        case ProfileClassificationJob():
            return job.counts()
        case FetchHealthMonitor():
            return job.windows().orderBy("window_start", ascending=False)
        case FailureSessionMonitor():
            return job.spells().orderBy("last_ms", ascending=False)
        case RunProgressMonitor() if settings.runs:
            pending_runs = read_folders(job.spark, [settings.runs], CRAWL_RUN).where(
                "state = 'pending'"
            )
            return job.progress(pending_runs).orderBy(col("done") - col("planned"))
    return None


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write_new(df, output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_and_save_report(df: DataFrame, report_dir: str | None, name: str) -> None:
    """Show the first rows of ``df`` and write the full result if ``report_dir`` is set."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
    if report_dir:
        write_new(df, f"{report_dir}/{name}")
        print(f"all rows are in {report_dir}/{name}")
    elif df.limit(_MAX_DISPLAY_ROWS + 1).count() > _MAX_DISPLAY_ROWS:
        print("pass --report FOLDER to save all rows")


def _show_crawl_summary(crawl_state: CrawlStateReader) -> None:
    """Print the crawl's current totals and a breakdown of failures by cause."""
    saved, rejected, abandoned = crawl_state.totals().first()
    print(
        f"{saved} profiles saved, {rejected} bodies rejected, {abandoned} requests given up"
    )
    if rejected or abandoned:
        by_cause = crawl_state.failures.groupBy("cause", "status", "error_code")
        counts = by_cause.agg(
            F.count("*").alias("requests"), F.max("error_text").alias("example")
        )
        counts.orderBy(desc("requests")).show(_MAX_DISPLAY_ROWS, truncate=80)
    if rejected:
        field = regexp_replace("path", r"\[\d+\]", "[]").alias("field")
        violation_counts = (
            crawl_state.rejected.select(inline("faults"))
            .groupBy(field, "fault")
            .count()
        )
        violation_counts.orderBy(desc("count")).show(_MAX_DISPLAY_ROWS, truncate=False)


def _fetch_batches(
    job: BatchedIngest, service: ProfileService, settings: Namespace
) -> None:
    print(f"running the crawl that is planned in {settings.state}")
    is_complete = job.run(service, settings.batches_per_save, settings.stop_after)
    print("the plan is complete" if is_complete else "stopped; start again to go on")
    _show_crawl_summary(job)


def ingest_range(spark: SparkSession, settings: Namespace) -> None:
    """Crawl an id range. Rerun with the same range and --state to resume."""
    service, slots = _service(spark, settings)
    job = RangeIngest(spark, settings.output, settings.state)
    job.plan(_build_run_df(spark, settings, RANGE, slots, begun=job.runs.first()))
    _fetch_batches(job, service, settings)


def ingest_list(spark: SparkSession, settings: Namespace) -> None:
    """Fetch the accounts that a text file lists, one id per line. It resumes like ingest-range."""
    service, slots = _service(spark, settings)
    job = ListIngest(spark, settings.output, settings.state)
    runs = _build_run_df(spark, settings, LIST, slots, begun=job.runs.first())
    # The saved plan contains the ids, so resuming works even if the list file has been deleted.
    if not job.is_planned or Storage(spark).matching(settings.ids):
        lines = read_id_list(spark, settings.ids, runs.first().run_id)
        if invalid := bad_lines(lines).orderBy("line_no").first():
            raise RunConfigError(
                f"line {invalid.line_no} of {settings.ids} is not an id: {invalid.line!r}"
            )
        job.plan(runs, lines)
    _fetch_batches(job, service, settings)


def crawl(spark: SparkSession, settings: Namespace) -> None:
    """Crawl the pending runs of the table crawl_runs; without --url, only show their workload."""
    tables = Tables(spark, settings.data)
    credentials = read_credentials(settings.credentials)
    service = HttpService(settings.url, credentials) if settings.url else None
    report_dir = settings.report
    if service and not report_dir:
        report_dir = f"{settings.output}/reports/{time.time_ns() // 1_000_000}"
    invalid_runs = refused_runs(tables.pending_runs, tables.id_lines)
    if count := invalid_runs.count():
        print(f"{count} runs cannot start and are passed over")
        _show_and_save_report(
            invalid_runs.orderBy("run_id"), report_dir, "refused_runs"
        )
    summary = crawl_and_count(
        tables.pending_runs, tables.id_lines, service, settings.output
    )
    _show_and_save_report(
        summary.orderBy("requests", ascending=False), report_dir, "workload"
    )
    if service:
        _show_crawl_summary(read_crawl_state(spark, settings.output))


def gap_list(spark: SparkSession, settings: Namespace) -> None:
    """Write the ids in a range that have no stored profile, as input for ingest-list."""
    runs = _build_run_df(spark, settings, RANGE)
    profiles = read_folders(spark, [settings.source])
    gap_counts = write_missing_ids(runs, profiles, settings.output, settings.files)
    print(f"{gap_counts.missing} ids are missing and {gap_counts.present} are present")


def repair(spark: SparkSession, settings: Namespace) -> None:
    """Refetch the missing ids in a range until no more are recovered."""
    service, slots = _service(spark, settings)
    runs = _build_run_df(spark, settings, RANGE, slots)
    profiles = read_folders(spark, [settings.source])
    refetch = refetch_from(
        Fetcher(service, slots, settings.max_retries), settings.backoff_s
    )
    missing = stored_ids(missing_ids(runs, profiles))
    result = repair_gaps(missing, refetch, settings.output, settings.files)
    result.groupBy("recovered_round").count().orderBy("recovered_round").show(
        _MAX_DISPLAY_ROWS
    )


def aggregate(spark: SparkSession, settings: Namespace) -> None:
    """Compact run folders into a single table with a small number of files."""
    aggregate_run_folders(
        spark, settings.source, settings.output, settings.id_bound, settings.max_files
    )


def classify(spark: SparkSession, settings: Namespace) -> None:
    """Classify stored profiles by account type and write the narrow reporting table."""
    profiles = read_folders(spark, [settings.source])
    write_classified(profiles, settings.output, _now(settings), settings.max_files)


def reports(spark: SparkSession, settings: Namespace) -> None:
    """Run the twelve standard reports on a stored and a classified table."""
    cities = _load_cities(spark, settings)
    report_params = settings.first_name, settings.last_name, settings.cutoff
    _write_or_show(
        all_reports(
            *_read_users_and_classified(spark, settings), cities, *report_params
        ),
        settings.output,
    )


def sql(spark: SparkSession, settings: Namespace) -> None:
    """Run a SQL query on the views users, users_extended, types, platforms and cities."""
    register_views(*_read_users_and_classified(spark, settings))
    register_name_views(_load_cities(spark, settings))
    _write_or_show(spark.sql(settings.statement, dict(settings.arg)), settings.output)


def follow(spark: SparkSession, settings: Namespace) -> None:
    """Run a streaming job on a folder of incoming files, resuming from the checkpoint in --output."""
    job_class = STREAMS[settings.stream]
    extra_args = [_now(settings)] if job_class is ProfileClassificationJob else []
    job = job_class(spark, settings.output, *extra_args)
    if settings.every:
        job.start(settings.source, processingTime=settings.every).awaitTermination()
    else:
        job.catch_up(settings.source)
    if (status := _get_stream_status(job, settings)) is not None:
        _show_and_save_report(status, settings.report, "standing")


def query(spark: SparkSession, settings: Namespace) -> None:
    """Run a named query on a folder of tables."""
    _write_or_show(
        discover_queries()[settings.name](spark, settings.data), settings.output
    )
