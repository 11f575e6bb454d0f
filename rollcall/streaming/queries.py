"""Named queries that run a streaming job over a table's files and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import PROFILE_COLUMNS
from rollcall.sources.storage import new_work_folder
from rollcall.sources.tables import CRAWL_END, Tables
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


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and clean each response once, and return the landing table."""
    job = ProfileIngestionJob(spark, new_work_folder(spark, "landing"))
    return job.catch_up(Tables(spark, data_dir).path("responses")).landed.read()


def stream_classify_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored profiles as they arrive and return row and account counts by type."""
    job = ProfileClassificationJob(
        spark, new_work_folder(spark, "classification"), CRAWL_END
    )
    return job.catch_up(Tables(spark, data_dir).path("users")).counts()


def stream_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most recently fetched profile with its source ``response_id``."""
    job = CurrentProfilesJob(spark, new_work_folder(spark, "current-profiles"))
    accounts = job.catch_up(Tables(spark, data_dir).path("responses")).accounts
    return accounts.read().select(*PROFILE_COLUMNS, "response_id")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures and rejected bodies per credential in ten-minute windows."""
    job = FetchHealthMonitor(spark, new_work_folder(spark, "fetch-health"))
    return job.catch_up(Tables(spark, data_dir).path("responses")).windows()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress and resume point of each pending range run."""
    tables = Tables(spark, data_dir)
    job = RunProgressMonitor(spark, new_work_folder(spark, "run-progress"))
    return job.catch_up(tables.path("responses")).progress(tables.pending_runs)


def stream_failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-credential sessions of three or more failures, using a two-minute session gap."""
    job = FailureSessionMonitor(spark, new_work_folder(spark, "failure-spells"))
    return job.catch_up(Tables(spark, data_dir).path("responses")).spells()
