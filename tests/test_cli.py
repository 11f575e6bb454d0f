"""End-to-end CLI tests, from recorded API calls to reports."""

import pytest

from rollcall.cli import main
from rollcall.sources.folders import read_run_folders
from rollcall.streaming.profiles import ProfileClassificationJob, ProfileIngestionJob
from tests.support import (
    body,
    call,
    column,
    list_data_files,
    make_id_lines,
    run,
    user,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    """Write tables in which run 1's second request fails and run 2 backfills most of its ids."""
    calls = [
        call(1, body(range(1, 25))),
        call(2, None, request_no=1, status=503),
        call(
            3,
            body([{"id": n, "deactivated": "deleted"} for n in range(25, 30)]),
            run_id=2,
        ),
    ]
    (tmp_path / "tables").mkdir()
    return write_tables(tmp_path / "tables", responses=calls)


def job(command):
    return main(command.split())


def test_crawl_backfill_and_report(spark, tables, tmp_path, capsys):
    crawl_dir = f"{tmp_path}/crawl"
    recorded_arg = f"--recorded {tables}/responses.parquet"
    range_args = f"@{tmp_path}/range.txt"
    source_arg = f"--source {crawl_dir}/data_*_*_*"
    (tmp_path / "range.txt").write_text(
        "--start-id 1  # the first account\n--id-count 29\n"
    )

    ingest_cmd = f"ingest-range {range_args} {recorded_arg} --run-id 1 --batch-size 24 --output {crawl_dir}"
    assert job(f"{ingest_cmd} --state {tmp_path}/state --stop-after 1") == 0
    assert "stopped" in capsys.readouterr().out
    assert job(f"{ingest_cmd} --state {tmp_path}/state") == 0
    stdout = capsys.readouterr().out
    assert "complete" in stdout and "24 profiles saved" in stdout and "503" in stdout
    assert job(f"{ingest_cmd} --state {tmp_path}/state --id-count 99") == 1
    assert "holds a plan without run 1 as it is now" in capsys.readouterr().err

    assert job(f"gap-list {range_args} {source_arg} --output {tmp_path}/gaps") == 0
    assert "6 ids are missing and 24 are present" in capsys.readouterr().out

    backfill_cmd = f"ingest-list --ids {tmp_path}/gaps {recorded_arg} --run-id 2 --output {crawl_dir}"
    assert job(f"{backfill_cmd} --state {tmp_path}/list_state") == 0
    (tmp_path / "other.txt").write_text("7\n")
    for ids_path, exit_code in (("gaps", 0), ("other.txt", 1), ("gone.txt", 0)):
        assert (
            job(
                f"{backfill_cmd} --state {tmp_path}/list_state --ids {tmp_path}/{ids_path}"
            )
            == exit_code
        )
    assert sorted(column(read_run_folders(spark, crawl_dir), "id")) == list(
        range(1, 30)
    )

    assert (
        job(
            f"aggregate {source_arg} --id-bound 29 --max-files 1 --output {tmp_path}/all"
        )
        == 0
    )
    assert len(list_data_files(tmp_path / "all")) == 1
    assert job(f"classify --source {tmp_path}/all --output {tmp_path}/typed") == 0
    input_args = f"--source {tmp_path}/all --classified {tmp_path}/typed"
    report_args = f"--cities {tables}/cities.parquet --first-name A --last-name B"
    assert job(f"reports {input_args} {report_args} --output {tmp_path}/reports") == 0
    types_df = spark.read.parquet(f"{tmp_path}/reports").where(
        "report = 'report_types'"
    )
    assert dict(types_df.select("label", "amount").collect()) == {
        "active": 24,
        "deleted": 4,
    }

    assert job(f"classify --source {tmp_path}/all --output {tmp_path}/typed") == 1
    assert "will not be overwritten" in capsys.readouterr().err


@pytest.mark.parametrize(
    "given, problem",
    [
        ("--id-count -1 --recorded calls", "bad_range"),
        ("--id-count 5 --url https://service.invalid/{ids}", "no_slots"),
        ("--id-count 5 --recorded calls --batch-size 23", "small_batch"),
        ("--id-count 5 --recorded calls --max-retries -1", "bad_retry"),
    ],
)
def test_invalid_run_fails_before_writing(tables, tmp_path, capsys, given, problem):
    given = given.replace("calls", f"{tables}/responses.parquet")
    path_args = f"--output {tmp_path}/new/out --state {tmp_path}/new/state"
    assert job(f"ingest-range --start-id 1 {given} {path_args}") == 1
    assert problem in capsys.readouterr().err
    assert not (tmp_path / "new").exists()


def test_invalid_id_list_is_rejected_with_line_number(tables, tmp_path, capsys):
    (tmp_path / "ids.txt").write_text("1\nid\n")
    path_args = f"--output {tmp_path}/out --state {tmp_path}/state"
    recorded_arg = f"--recorded {tables}/responses.parquet"
    assert job(f"ingest-list --ids {tmp_path}/ids.txt {recorded_arg} {path_args}") == 1
    assert "line 2 of" in capsys.readouterr().err
    assert not list(tmp_path.glob("out/data_*"))


def test_named_query_is_printed(tables, capsys):
    assert job(f"query validate_bodies --data {tables}") == 0
    assert "valid" in capsys.readouterr().out


def test_sql_binds_parameters_as_literals(spark, tmp_path):
    # Synthetic SQL injection payload: it would match every user if interpolated into the query.
    name = "x' OR 'a' = 'a"
    last_seen = {"time": 0, "platform": 2}
    users = [
        user(1, last_name=name, last_seen=last_seen),
        user(2, last_name="x", last_seen=last_seen),
    ]
    source_arg = f"--source {write_tables(tmp_path, users=users)}/users.parquet"
    assert job(f"classify {source_arg} --output {tmp_path}/typed") == 0
    statement = """
        SELECT id, type, platform_name FROM users_extended
        JOIN types USING (user_type) JOIN platforms USING (platform)
        WHERE id IN (SELECT id FROM users WHERE last_name = :name)"""
    options = (
        f"{source_arg} --classified {tmp_path}/typed --output {tmp_path}/answer".split()
    )
    assert main(["sql", statement, "--arg", f"name={name}", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [
        (1, "non-active", "iPhone")
    ]


def test_classification_stream_consumes_ingestion_output(spark, tables, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    classified_dir = f"{tmp_path}/typed"
    for _ in range(2):
        assert (
            job(
                f"follow landing --source {tables}/responses.parquet --output {landing_dir}"
            )
            == 0
        )
        assert (
            job(
                f"follow classification --source {landing_dir}/landed --output {classified_dir}"
            )
            == 0
        )
    assert ProfileIngestionJob(spark, landing_dir).landed.read().count() == 29
    counts_df = ProfileClassificationJob(spark, classified_dir, now=0).counts()
    assert sorted(counts_df.collect()) == [("active", 24, 24), ("deleted", 5, 5)]


def test_crawl_without_service_is_a_dry_run(spark, tmp_path, capsys):
    write_tables(tmp_path, crawl_runs=[run(1, 1, 999)])
    assert job(f"crawl --data {tmp_path} --output {tmp_path}/out") == 0
    assert "data_1_1000_1001" in capsys.readouterr().out
    assert not (tmp_path / "out").exists()


def test_crawl_reports_skipped_runs(spark, tmp_path, capsys):
    runs = [
        run(1),
        run(2, slots=0),
        run(3, kind="list"),
        run(4, kind="list"),
        run(5, kind="Range"),
    ]
    write_tables(
        tmp_path,
        crawl_runs=runs,
        id_lines=[*make_id_lines(3, [1, "x"]), *make_id_lines(1, ["x"])],
    )
    assert job(f"crawl --data {tmp_path} --output {tmp_path}/out") == 0
    stdout = capsys.readouterr().out
    assert "3 runs cannot start" in stdout
    for row in ("|2|no_slots|NULL|", "|3|bad_list|2|", "|5|unknown_kind|NULL|"):
        assert row in stdout.replace(" ", "")


def test_aggregate_rejects_output_matching_source_glob(spark, tmp_path, capsys):
    assert (
        job(f"aggregate --source {tmp_path}/data_*_*_* --output {tmp_path}/data_0_0_1")
        == 1
    )
    assert "would be read as input" in capsys.readouterr().err


def test_reports_fall_back_to_builtin_city_lookup(spark, tmp_path):
    users = [
        user(1, city={"id": 60}),
        user(2, city={"id": 60}),
        user(3, city={"id": 61}),
    ]
    source_arg = f"--source {write_tables(tmp_path, users=users)}/users.parquet"
    assert job(f"classify {source_arg} --output {tmp_path}/typed") == 0
    report_args = f"--classified {tmp_path}/typed --first-name A --last-name B"
    assert job(f"reports {source_arg} {report_args} --output {tmp_path}/reports") == 0
    top_cities_df = spark.read.parquet(f"{tmp_path}/reports").where(
        "report = 'report_top_cities'"
    )
    assert top_cities_df.select("label", "amount").collect() == [("Kazan", 2)]


def test_monitor_prints_progress_after_processing_available_data(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, crawl_runs=[run(1, 1, 99)], responses=[call(1, body([1]))]
    )
    input_args = (
        f"--source {data_dir}/responses.parquet --runs {data_dir}/crawl_runs.parquet"
    )
    assert job(f"follow run-progress {input_args} --output {tmp_path}/progress") == 0
    assert "|1|5|1|1|" in capsys.readouterr().out.replace(" ", "")
