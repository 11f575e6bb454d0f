"""Tests for range and list ingestion against a fake service: output, validation and recovery."""

from collections import defaultdict
from threading import Lock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from rollcall.errors import IncompleteOutputError, RunConfigError
from rollcall.ingest.cycle import crawl
from rollcall.ingest.fetch import Fetcher
from rollcall.ingest.lists import ListIngest, ingest_lists
from rollcall.ingest.ranges import RangeIngest, ingest_ranges
from rollcall.plans.requests import plan_ranges
from rollcall.schemas import CRAWL_RUN, ID_LINE, RESPONSE
from rollcall.sources.folders import read_run_folders
from rollcall.sources.service import Reply
from rollcall.sources.storage import StagingFolder, Storage
from tests.support import (
    FakeService,
    body,
    call,
    column,
    list_data_files,
    make_df,
    make_id_lines,
    run,
)

# Run 1 has four batches of two requests. Its second batch yields no rows, and neither does run 2.
RUNS = [
    run(1, 0, 179, batch_size=50, max_retries=1),
    run(2, 500, 3),
    run(3, 0, 9, slots=0),
]
FOLDERS = ["data_0_179_1001", "data_500_503_1002"]
SCRIPTED_REPLIES = {
    24: [Reply(503), Reply(200, body(range(24, 48)))],
    48: [Reply(None)],
    72: [Reply(200, "<html>made-up outage page</html>")],
    500: [Reply(200, "{}")],
}
SAVED_IDS = [*range(48), *range(96, 180)]
EXPECTED_CALLS = [0, 24, 24, 48, 48, 72, 96, 120, 144, 168, 500]


@pytest.fixture
def service(tmp_path):
    return FakeService(tmp_path / "calls.log", SCRIPTED_REPLIES)


@pytest.fixture
def start(spark, tmp_path):
    """Return a job factory that simulates a new process with only the output and state paths."""
    return lambda: RangeIngest(spark, str(tmp_path / "out"), str(tmp_path / "state"))


@pytest.fixture
def planned(spark, start):
    job = start()
    job.plan(make_df(spark, RUNS, CRAWL_RUN))
    return job


def list_batch_folders(tmp_path):
    return sorted(path.name for path in tmp_path.glob("state/saves/*/batches/batch=*"))


def assert_complete(spark, tmp_path, job):
    output_dir = str(tmp_path / "out")
    assert Storage(spark).names_in(output_dir) == FOLDERS
    assert sorted(column(read_run_folders(spark, output_dir), "id")) == SAVED_IDS
    batches_df = job.batches.select(
        "run_id", "batch_no", "first_id", "last_id", "saved_rows"
    )
    assert sorted(batches_df.collect()) == [
        (1, 0, 0, 47, 48),
        (1, 1, 48, 95, 0),
        (1, 2, 96, 143, 48),
        (1, 3, 144, 179, 36),
        (2, 0, 500, 503, 0),
    ]
    assert sorted(
        job.rejected.select("run_id", "request_no", "verdict", "body").collect()
    ) == [
        (1, 3, "not_json", SCRIPTED_REPLIES[72][0].body),
        (2, 0, "bad_shape", "{}"),
    ]


def test_range_ingest_compacts_each_run_and_then_deletes_its_batches(
    spark, tmp_path, planned, service
):
    assert planned.run(service)
    assert_complete(spark, tmp_path, planned)
    assert service.asked() == EXPECTED_CALLS
    assert len(list_data_files(tmp_path / "out")) == 1
    assert list_batch_folders(tmp_path) == []


def test_stopped_ingest_resumes_without_refetching_completed_batches(
    spark, tmp_path, planned, start, service
):
    assert not planned.run(service, batches_per_save=2, stop_after=3)
    assert list_batch_folders(tmp_path) == ["batch=1_0", "batch=1_2"]
    assert service.asked() == EXPECTED_CALLS[:8]
    assert not (tmp_path / "out").exists()

    assert start().run(service)
    assert_complete(spark, tmp_path, start())
    files = sorted(tmp_path.rglob("*"))
    assert start().run(service)
    assert service.asked() == EXPECTED_CALLS
    assert sorted(tmp_path.rglob("*")) == files


def test_fetch_crash_loses_only_the_in_progress_checkpoint(
    spark, tmp_path, planned, start, service
):
    failing_service = FakeService(
        tmp_path / "failing.log", {**SCRIPTED_REPLIES, 144: [RuntimeError("power cut")]}
    )
    with pytest.raises(PythonException, match="power cut"):
        planned.run(failing_service, batches_per_save=2)
    assert start().run(service)
    assert service.asked() == EXPECTED_CALLS[6:]
    assert_complete(spark, tmp_path, start())


def test_partial_checkpoint_is_ignored(
    spark, tmp_path, planned, start, service, monkeypatch
):
    def crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StagingFolder, "publish", crash)
        planned.run(service)
    assert start().batches.where(col("saved_rows").isNotNull()).isEmpty()
    assert start().run(service)
    assert_complete(spark, tmp_path, start())


def test_recovers_from_crash_between_run_folder_renames(
    spark, tmp_path, start, monkeypatch
):
    service = FakeService(tmp_path / "calls.log")
    start().plan(make_df(spark, RUNS, CRAWL_RUN))
    original_rename = Storage.rename
    rename_lock = Lock()

    def rename_first_run_only(storage, source, target):
        with rename_lock:
            if list(tmp_path.glob("out/data_*")):
                raise OSError("power cut")
            original_rename(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Storage, "rename", rename_first_run_only)
        start().run(service)
    calls_before_restart = service.asked()
    assert start().run(service)
    assert service.asked() == calls_before_restart
    saved_ids = column(read_run_folders(spark, str(tmp_path / "out")), "id")
    assert sorted(saved_ids) == [*range(180), *range(500, 504)]


def test_incomplete_output_is_not_published_and_batches_are_retained(
    tmp_path, planned, start, service
):
    planned.run(service, stop_after=1)
    list_data_files(next(tmp_path.glob("state/saves/*/batches")))[0].unlink()
    with pytest.raises(IncompleteOutputError, match="84 rows instead of 132"):
        start().run(service)
    assert not list(tmp_path.glob("out/data_*"))
    assert list_batch_folders(tmp_path) == ["batch=1_0", "batch=1_2", "batch=1_3"]


def test_existing_output_raises_before_any_request(spark, tmp_path, service):
    (tmp_path / "out" / FOLDERS[1]).mkdir(parents=True)
    runs_df = make_df(spark, RUNS, CRAWL_RUN)
    with pytest.raises(FileExistsError, match=FOLDERS[1]):
        ingest_ranges(runs_df, service, f"{tmp_path}/out", f"{tmp_path}/state")
    assert service.calls() == []


def test_output_created_after_planning_raises(tmp_path, planned, service):
    (tmp_path / "out" / FOLDERS[0]).mkdir(parents=True)
    with pytest.raises(FileExistsError, match=FOLDERS[0]):
        planned.run(service)
    assert len(list_batch_folders(tmp_path)) == 3


def test_insufficient_credentials_raise_before_any_request(tmp_path, planned):
    service = FakeService(tmp_path / "calls.log", slots=1)
    with pytest.raises(ValueError, match="too few"):
        planned.run(service)
    assert service.calls() == []


def test_rate_limit_applies_per_credential_across_runs(spark, tmp_path):
    service = FakeService(tmp_path / "calls.log", waits=True)
    runs_df = make_df(
        spark, [run(1, 0, 8 * 24 - 1), run(2, 1000, 6 * 24 - 1)], CRAWL_RUN
    )
    assert Fetcher(service, 2, 0).fetch(plan_ranges(runs_df)).count() == 14
    calls_by_key = defaultdict(list)
    for credential, first_id, timestamp in service.calls():
        calls_by_key[credential].append((first_id, timestamp))
    assert [id_ for id_, _ in calls_by_key["key-0"]] == [
        0,
        24,
        48,
        72,
        1000,
        1024,
        1048,
    ]
    assert [id_ for id_, _ in calls_by_key["key-1"]] == [
        96,
        120,
        144,
        168,
        1072,
        1096,
        1120,
    ]
    for calls in calls_by_key.values():
        assert all(
            fourth[1] - first[1] > 0.95 for first, fourth in zip(calls, calls[3:])
        )


def test_rate_limited_fetch_rejects_speculative_execution(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.speculation": "true"})
    fetcher = Fetcher(FakeService(tmp_path / "calls.log", waits=True), 2, 0)
    with pytest.raises(RunConfigError, match="speculative"):
        fetcher.fetch(plan_ranges(make_df(spark, RUNS, CRAWL_RUN)))


def test_list_ingest_rejects_invalid_list_and_processes_the_rest(
    spark, tmp_path, service
):
    runs_df = make_df(
        spark, [run(n, n, 0, kind="list") for n in range(1, 5)], CRAWL_RUN
    )
    id_lines = [
        *make_id_lines(1, ["+9", "009", *range(80, 57, -1)]),
        *make_id_lines(2, [1, " 2"]),
        *make_id_lines(3, [72]),
    ]
    args = runs_df, make_df(spark, id_lines, ID_LINE), service, str(tmp_path / "out")

    result = ingest_lists(*args, str(tmp_path / "report"))
    assert service.asked() == [9, 58, 72]
    assert sorted(column(result.profiles, "id")) == [9, 9, *range(58, 81)]
    assert result.bad_lines.collect() == [(2, 2, " 2")]
    assert column(result.rejected, "verdict") == ["not_json"]
    folders = Storage(spark).names_in(str(tmp_path / "out"))
    assert folders == ["data_1_1_1001", "data_3_3_1003", "data_4_4_1004"]

    with pytest.raises(FileExistsError):
        ingest_lists(*args, str(tmp_path / "second_report"))
    assert len(service.calls()) == 3


def test_stopped_list_ingest_resumes_and_uses_all_slots(spark, tmp_path):
    service = FakeService(tmp_path / "calls.log")
    folders = str(tmp_path / "out"), str(tmp_path / "state")
    runs_df = make_df(spark, [run(1, kind="list", batch_size=48)], CRAWL_RUN)
    initial_job = ListIngest(spark, *folders)
    initial_job.plan(runs_df, make_df(spark, make_id_lines(1, range(140)), ID_LINE))

    assert not initial_job.run(service, stop_after=1)
    assert sorted(request[:2] for request in service.calls()) == [
        ("key-0", 0),
        ("key-1", 72),
    ]
    assert initial_job.profiles.isEmpty()

    resumed_job = ListIngest(spark, *folders)
    assert resumed_job.run(service)
    assert service.asked() == list(range(0, 140, 24))
    assert column(resumed_job.profiles, "id") == list(range(140))


def test_rerunning_completed_crawl_fetches_nothing(spark, tmp_path):
    service = FakeService(tmp_path / "calls.log")
    runs_df = make_df(
        spark, [run(1, 1, 2), run(2, kind="list", batch_size=-1)], CRAWL_RUN
    )
    id_lines_df = make_df(spark, make_id_lines(2, [9, 8]), ID_LINE)
    for _ in range(2):
        profiles_df = crawl(runs_df, id_lines_df, service, str(tmp_path / "crawl"))
        assert sorted(column(profiles_df, "id")) == [1, 2, 3, 8, 9]
    assert service.asked() == [1, 9]


def test_incremental_crawl_fetches_only_new_runs(spark, tmp_path):
    service = FakeService(tmp_path / "calls.log")

    def crawl_ids(runs, id_lines):
        tables = make_df(spark, runs, CRAWL_RUN), make_df(spark, id_lines, ID_LINE)
        return sorted(column(crawl(*tables, service, str(tmp_path / "crawl")), "id"))

    assert crawl_ids(
        [run(1, 1, 1), run(2, kind="list")], make_id_lines(2, ["oops"])
    ) == [1, 2]
    runs = [run(1, 1, 1), run(2, kind="list"), run(3, 50, 1)]
    assert crawl_ids(runs, make_id_lines(2, [9])) == [1, 2, 9, 50, 51]
    for changed_inputs in ([run(1, 1, 5), run(4, 70)], make_id_lines(2, [9])), (
        runs,
        make_id_lines(2, [9, 10]),
    ):
        with pytest.raises(RunConfigError, match="as it is now"):
            crawl_ids(*changed_inputs)
    assert service.asked() == [1, 9, 50]


def test_rejects_state_folder_from_different_run_config(
    spark, tmp_path, planned, service
):
    folders = str(tmp_path / "out"), str(tmp_path / "state")
    for runs in ([run(1, 0, 180)], [*RUNS, run(4, 900)]):
        with pytest.raises(RunConfigError, match="as it is now"):
            ingest_ranges(make_df(spark, runs, CRAWL_RUN), service, *folders)
    assert service.calls() == []


def test_warns_when_slots_exceed_cores(spark, tmp_path, caplog):
    slots = 2 * spark.sparkContext.defaultParallelism + 1
    fetcher = Fetcher(
        FakeService(tmp_path / "calls.log", waits=True, slots=slots), slots, 0
    )
    fetcher.fetch(plan_ranges(make_df(spark, RUNS, CRAWL_RUN)))
    assert "take 3 times as long" in caplog.text
