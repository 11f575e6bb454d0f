"""Tests for the live crawl, using the HTTP client with a fake, offline transport.

The URL and credentials are dummy values.
"""

import pytest
from pyspark.errors import PythonException

from rollcall.cli import main
from rollcall.errors import RunConfigError
from rollcall.ingest.cycle import read_crawl_state
from rollcall.ingest.queries import crawl_live_service
from rollcall.sources.folders import read_run_folders
from rollcall.sources.service import (
    CREDENTIALS_SETTING,
    OUTPUT_SETTING,
    URL_SETTING,
    Reply,
)
from tests.support import FakeService, column, run, write_tables

URL = "https://service.invalid/users?ids={ids}"


@pytest.fixture
def keys(tmp_path):
    (tmp_path / "keys.txt").write_text("made-up-0\nmade-up-1\n")
    return str(tmp_path / "keys.txt")


@pytest.fixture
def serve(tmp_path, monkeypatch):
    def start_service(log_name, replies=None):
        service = FakeService(tmp_path / log_name, replies)
        monkeypatch.setattr("rollcall.sources.service.urlopen", service.transport)
        return service

    return start_service


def test_crashed_crawl_resumes_without_refetching_completed_batches(
    spark, tmp_path, settings, keys, serve
):
    data_dir = write_tables(tmp_path, crawl_runs=[run(1, 0, 143, batch_size=48)])
    settings({URL_SETTING: URL, CREDENTIALS_SETTING: keys})
    with pytest.raises(RunConfigError, match=OUTPUT_SETTING):
        crawl_live_service(spark, data_dir)

    settings({OUTPUT_SETTING: f"{tmp_path}/crawl"})
    failing_service = serve("crashing.log", {96: [RuntimeError("power cut")]})
    with pytest.raises(PythonException, match="power cut"):
        crawl_live_service(spark, data_dir)
    assert {("made-up-0", 0), ("made-up-1", 24)} < {
        call[:2] for call in failing_service.calls()
    }

    service = serve("calls.log")
    assert crawl_live_service(spark, data_dir).select(
        "run_id", "saved_rows"
    ).collect() == [(1, 144)]
    assert service.asked() == [96, 120]
    assert column(read_run_folders(spark, f"{tmp_path}/crawl/ranges"), "id") == list(
        range(144)
    )


def test_empty_crawl_prints_failure_reasons_and_saves_reports(
    spark, tmp_path, keys, serve, capsys
):
    invalid_runs = [run(run_id, slots=0) for run_id in range(2, 302)]
    data_dir = write_tables(
        tmp_path, crawl_runs=[run(1, 0, 71, max_retries=0), *invalid_runs]
    )
    auth_errors = [Reply(401, "the key has expired")]
    serve(
        "calls.log",
        {0: auth_errors, 24: auth_errors, 48: [Reply(200, '{"execute_errors": []}')]},
    )
    output_dir = f"{tmp_path}/crawl"
    command = f"crawl --data {data_dir} --url {URL} --credentials {keys} --output {output_dir}"
    assert main(command.split()) == 0

    stdout = capsys.readouterr().out
    assert "0 profiles saved, 1 bodies rejected, 2 requests given up" in stdout
    for row in ("|http_error|401|NULL|2|thekeyhasexpired|", "|$.response|missing|1|"):
        assert row in stdout.replace(" ", "")
    assert sorted(
        column(read_crawl_state(spark, output_dir).failures, "request_no")
    ) == [0, 1]
    assert spark.read.parquet(f"{output_dir}/reports/*/refused_runs").count() == len(
        invalid_runs
    )
