"""Tests for stored tables: folder aggregation, schema drift and merges."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod

from rollcall.schemas import (
    CRAWL_RUN,
    LONG,
    PROFILE,
    STORED_PROFILE,
    TEXT,
    build_struct,
)
from rollcall.sources.account_table import AccountTable, id_block
from rollcall.sources.batch_table import BatchTable, keep_last_update
from rollcall.sources.folders import RUN_FOLDER_GLOB, read_folders
from rollcall.sources.storage import StagingFolder, new_work_folder
from rollcall.sources.tables import Tables
from rollcall.store.aggregate import aggregate_run_folders
from rollcall.store.census import CensusTable, compute_daily_census
from rollcall.store.current import get_latest_rows, upsert_profiles
from tests.support import (
    to_multiset,
    list_data_files,
    make_df,
    physical_plan,
    run,
    seen,
    user,
)

ID_NAME_SCHEMA = build_struct(id=LONG, name=TEXT)
LARGE_ID = 5 << 20


@pytest.fixture
def run_folders(spark, awkward_dir, tmp_path):
    profiles = Tables(spark, awkward_dir).users.drop("run_id")
    for part in range(3):
        part_df = profiles.where(pmod("id", lit(3)) == part).repartition(2)
        part_df.write.parquet(f"{tmp_path}/data_{part}_{part}_1")
    return profiles


def test_aggregate_compacts_all_rows_below_id_bound(spark, tmp_path, run_folders):
    expected = to_multiset(run_folders.where("id < 100"))
    for name in ("first", "second"):
        output = f"{tmp_path}/{name}"
        result = aggregate_run_folders(
            spark, f"{tmp_path}/{RUN_FOLDER_GLOB}", output, 100, max_files=2
        )
        assert to_multiset(result) == expected
        assert len(list_data_files(output)) == 2
    with pytest.raises(FileExistsError):
        aggregate_run_folders(spark, f"{tmp_path}/{RUN_FOLDER_GLOB}", output)


@pytest.mark.parametrize(
    "output", ["{}/data_0_0_9", "{}/data_1_1_1/all", "file:{}/x/../data_a_b_c/"]
)
def test_aggregate_rejects_output_path_overlapping_input_glob(spark, tmp_path, output):
    with pytest.raises(ValueError, match="read as input"):
        aggregate_run_folders(
            spark, f"{tmp_path}/{RUN_FOLDER_GLOB}", output.format(tmp_path)
        )


def test_folders_with_schema_drift_are_read_with_declared_schema(spark, tmp_path):
    older = make_df(
        spark, [({"time": 5}, 1), (None, 2)], "last_seen struct<time: long>, id int"
    )
    newer = make_df(spark, [(3, "Ann", 7)], "id long, first_name string, extra int")
    older.write.parquet(f"{tmp_path}/older")
    newer.write.parquet(f"{tmp_path}/newer")
    df = read_folders(spark, [f"{tmp_path}/newer", f"{tmp_path}/older"])
    assert df.schema == PROFILE
    assert sorted(df.select("id", "first_name", "last_seen", "photos").collect()) == [
        (1, None, (5, None), None),
        (2, None, None, None),
        (3, "Ann", None, None),
    ]


def test_get_latest_rows_returns_input_subset_and_is_idempotent(spark, awkward_dir):
    users = Tables(spark, awkward_dir).users
    latest = get_latest_rows(users)
    assert to_multiset(latest) <= to_multiset(users)
    assert to_multiset(get_latest_rows(latest.repartition(5))) == to_multiset(latest)


@pytest.fixture
def table(spark, tmp_path):
    accounts = AccountTable(spark, str(tmp_path / "accounts"), ID_NAME_SCHEMA)
    accounts.merge(
        make_df(
            spark, [(1, "a"), (2, None), (3, "c"), (LARGE_ID, "far")], ID_NAME_SCHEMA
        )
    )
    return accounts


def test_merge_rewrites_only_changed_buckets(spark, tmp_path, table):
    before = table.read()
    source = make_df(
        spark, [(2, None), (3, None), (-4, "d"), (LARGE_ID, "far")], ID_NAME_SCHEMA
    )
    changes = dict(table.compare(source).select("id", "change").collect())
    assert changes == {
        2: "unchanged",
        3: "updated",
        -4: "inserted",
        LARGE_ID: "unchanged",
    }

    table.merge(source)
    assert dict(table.read().collect()) == {
        1: "a",
        2: None,
        3: None,
        -4: "d",
        LARGE_ID: "far",
    }
    assert dict(before.collect())[3] == "c"
    rewritten = (tmp_path / "accounts" / table.versions()[-1]).glob("bucket=*")
    assert sorted(path.name for path in rewritten) == ["bucket=0", "bucket=4095"]

    files = list_data_files(tmp_path)
    table.merge(source)
    assert list_data_files(tmp_path) == files


def test_upsert_result_requires_no_extra_shuffle(spark, table):
    merged = upsert_profiles(
        table, make_df(spark, [(2, None), (3, None), (-4, "d")], ID_NAME_SCHEMA)
    )
    changes = {
        1: "kept",
        2: "unchanged",
        3: "updated",
        -4: "inserted",
        LARGE_ID: "kept",
    }
    assert dict(merged.select("id", "change").collect()) == changes
    assert to_multiset(merged.drop("change")) == to_multiset(table.read())
    assert "Exchange" not in physical_plan(merged)


def test_latest_rows_are_partitioned_by_id_block_and_include_skewed_ids(
    spark, monkeypatch
):
    monkeypatch.setattr("rollcall.operators.ordering.GROUP_LIMIT", 5)
    rows = [
        user(account, n)
        for account, size in [(1, 9), (2, 3), (None, 9)]
        for n in range(size)
    ]
    latest = get_latest_rows(make_df(spark, rows, STORED_PROFILE))
    assert to_multiset(latest.select("id", "run_id")) == {
        (1, 8): 1,
        (2, 2): 1,
        (None, 8): 1,
    }
    plans = map(physical_plan, (latest, latest.repartition(id_block())))
    assert len({plan.count("Exchange") for plan in plans}) == 1


def test_failed_merge_leaves_table_unchanged(spark, table, monkeypatch):
    def crash(*_):
        raise OSError("power cut")

    before = to_multiset(table.read())
    source = make_df(spark, [(1, "new"), (LARGE_ID, "new")], ID_NAME_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StagingFolder, "publish", crash)
        table.merge(source)
    assert to_multiset(table.read()) == before
    table.merge(source)
    assert dict(table.read().collect()) == {1: "new", 2: None, 3: "c", LARGE_ID: "new"}


def test_small_merges_across_buckets_have_bounded_write_amplification(spark, tmp_path):
    table = AccountTable(spark, str(tmp_path), ID_NAME_SCHEMA, retention=1)
    expected = {
        bucket * LARGE_ID + offset: "old"
        for bucket in range(3)
        for offset in range(3000)
    }
    table.merge(make_df(spark, expected.items(), ID_NAME_SCHEMA))
    rows_written = 0
    for i in range(9):
        batch = {
            bucket * LARGE_ID + n: str(i) for bucket in range(3) for n in (i, i + 1)
        }
        table.merge(make_df(spark, batch.items(), ID_NAME_SCHEMA))
        expected |= batch
        files = list_data_files(tmp_path / table.versions()[-1])
        rows_written += sum(pq.read_metadata(file).num_rows for file in files)
    assert rows_written < 4 * 9 * len(batch)
    assert len(table.versions()) <= 5
    assert sorted(
        AccountTable(spark, str(tmp_path), ID_NAME_SCHEMA).read().collect()
    ) == [*expected.items()]


def test_merge_appends_only_changed_rows_as_plain_parquet(spark, tmp_path, table):
    table.merge(make_df(spark, [(1, "a"), (3, "new")], ID_NAME_SCHEMA))
    appended = spark.read.parquet(str(tmp_path / "accounts" / table.versions()[-1]))
    assert appended.select("id", "name").collect() == [(3, "new")]
    assert not list(tmp_path.rglob("*.json"))


def test_account_table_compacts_incrementally_and_deletes_only_own_versions(
    spark, tmp_path, table
):
    table.merge(make_df(spark, [(1, "stale")], ID_NAME_SCHEMA))
    existing_versions = table.versions()
    expected = dict(table.read().collect())
    reopened = AccountTable(
        spark, str(tmp_path / "accounts"), ID_NAME_SCHEMA, retention=2
    )
    for i in range(5):
        before = reopened.read()
        batch = {1: str(i), 10 + i: "new"}
        reopened.merge(make_df(spark, batch.items(), ID_NAME_SCHEMA))
        assert sorted(before.collect()) == sorted(expected.items())
        expected |= batch
    assert sorted(table.read().collect()) == sorted(expected.items())
    # The second compaction covered the whole table; its output was too large for the third.
    versions_read = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert versions_read == {"v0000000005-v0000000001", "v0000000007-v0000000006"}
    assert reopened.versions()[:-3] == existing_versions


def test_batch_table_reads_from_snapshot_and_deletes_only_own_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.batch_table.BATCHES_PER_SNAPSHOT", 3)
    first_writer, table = (
        BatchTable(spark, str(tmp_path), ID_NAME_SCHEMA, keep_last_update("id"))
        for _ in range(2)
    )
    first_writer.append(make_df(spark, [(-1, "first")], ID_NAME_SCHEMA), 0)
    for batch_id in [*range(1, 10), 9]:
        table.append(
            make_df(spark, [(batch_id % 2, str(batch_id))], ID_NAME_SCHEMA), batch_id
        )
    assert dict(table.read().collect()) == {-1: "first", 0: "8", 1: "9"}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=8",
        "batch=9",
    }
    assert sorted(path.name[-1] for path in tmp_path.glob("batch=*")) == list("06789")


def test_saving_census_day_again_overwrites_all_its_rows(spark, tmp_path):
    runs = make_df(spark, [run(1)], CRAWL_RUN)
    census_table = CensusTable(spark, str(tmp_path))

    def save(users, *days):
        days_df = make_df(spark, zip(days), "day_no long")
        census_table.save(
            compute_daily_census(make_df(spark, users, STORED_PROFILE), runs, days_df)
        )
        return sorted(census_table.read().collect())

    assert save([user(1, last_seen=seen(0))], -1, 179, 180) == [
        (179, 0, 1),
        (180, 1, 1),
    ]
    assert save([user(1, deactivated="banned")], 180) == [(179, 0, 1), (180, 4, 1)]
    assert save([], 179) == [(180, 4, 1)]


def test_work_folders_are_unique_and_under_shared_checkpoint_dir(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "job")
