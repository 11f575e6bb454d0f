"""Tests for streaming jobs with out-of-order, duplicate and late input, a crash and restarts."""

import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.functions.times import YEAR_S
from rollcall.ingest.sql import VALIDATED_RESPONSES
from rollcall.schemas import PROFILE_COLUMNS
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.store.sql import CLASSIFIED_USERS
from rollcall.streaming import sql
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
from tests.support import SCHEMAS, arrow, assert_matches_sql, call


@pytest.fixture(autouse=True)
def few_partitions_and_early_snapshots(settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr("rollcall.sources.batch_table.BATCHES_PER_SNAPSHOT", 2)


def run_stream_with_restarts(job_factory, table_path, input_dir):
    """Stream a table as three files of shuffled rows, each dated a year before the previous one.
    The first run reads one file. The second crashes after writing its batch, so the third replays
    that batch and reads the remaining file."""
    table = pq.read_table(table_path)
    row_order = random.Random(2).sample(range(table.num_rows), table.num_rows)
    input_dir.mkdir()

    def write_input_file(index):
        pq.write_table(table.take(row_order[index::3]), input_dir / f"{index}.parquet")
        os.utime(input_dir / f"{index}.parquet", (0, time.time() - index * YEAR_S))

    write_input_file(0)
    job_factory().catch_up(str(input_dir))

    failing_job = job_factory()
    original_write = failing_job.write

    def write_and_crash(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise OSError("power cut")

    failing_job.write = write_and_crash
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(str(input_dir))

    # A processed file is never read again, so corrupting it must not affect the restart.
    (input_dir / "0.parquet").write_text("not Parquet")
    write_input_file(2)
    return job_factory().catch_up(str(input_dir))


@pytest.fixture
def fed(spark, awkward_dir, tmp_path):
    def run_job(job_class, *args, table="responses"):
        path = Tables(spark, awkward_dir).path(table)
        job_factory = partial(job_class, spark, f"{tmp_path}/job", *args)
        return run_stream_with_restarts(job_factory, path, tmp_path / "inbox")

    return run_job


def test_profile_ingestion(fed, awkward_dir):
    job = fed(ProfileIngestionJob)
    assert_matches_sql(job.landed.read(), awkward_dir, sql.LANDED_PROFILES)
    rejected_sql = f"SELECT response_id, verdict, body FROM {VALIDATED_RESPONSES} WHERE verdict <> 'valid'"
    quarantined = job.quarantine.read().select("response_id", "verdict", "body")
    assert_matches_sql(quarantined, awkward_dir, rejected_sql)


def test_classification(fed, awkward_dir):
    job = fed(ProfileClassificationJob, CRAWL_END, table="users")
    assert_matches_sql(job.counts(), awkward_dir, sql.TYPE_COUNTS)
    assert_matches_sql(job.classified.read(), awkward_dir, CLASSIFIED_USERS)


def test_current_profiles(fed, awkward_dir):
    accounts = fed(CurrentProfilesJob).accounts
    current = accounts.read().select(*PROFILE_COLUMNS, "response_id")
    assert_matches_sql(current, awkward_dir, sql.CURRENT_PROFILES)
    assert len(accounts.versions()) == 3


def test_fetch_health(fed, awkward_dir):
    assert_matches_sql(fed(FetchHealthMonitor).windows(), awkward_dir, sql.FETCH_HEALTH)


def test_run_progress(spark, fed, awkward_dir):
    progress = fed(RunProgressMonitor).progress(Tables(spark, awkward_dir).pending_runs)
    assert_matches_sql(progress, awkward_dir, sql.RUN_PROGRESS)


def test_failure_sessions(fed, awkward_dir):
    assert_matches_sql(
        fed(FailureSessionMonitor).spells(), awkward_dir, sql.FAILURE_SESSIONS
    )


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_failures(file_name, seconds):
        failures = (
            call(second, status=None, at_us=second * 10**6) for second in seconds
        )
        pq.write_table(arrow(failures, SCHEMAS["responses"]), tmp_path / file_name)
        (tmp_path / file_name).rename(input_dir / file_name)
        query.processAllAvailable()
        return sorted(job.spells().select("first_ms", "last_ms", "failures").collect())

    job = FailureSessionMonitor(spark, f"{tmp_path}/job")
    query = job.start(str(input_dir), processingTime="100 milliseconds")
    try:
        assert process_failures("early", [0, 1, 2, 122, 123, 124]) == [
            (0, 2000, 3),
            (122_000, 124_000, 3),
        ]
        assert process_failures("late", [3, 124]) == [(0, 124_000, 7)]
    finally:
        query.stop()
