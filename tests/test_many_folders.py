"""Tests for crawls with many short runs, each writing to its own folders."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod

from rollcall.ingest.ranges import ingest_ranges
from rollcall.schemas import CRAWL_RUN, STORED_PROFILE
from rollcall.sources.folders import read_folders, read_run_folders, write_subfolders
from rollcall.sources.storage import Storage
from rollcall.sources.tables import Tables
from tests.support import FakeService, to_multiset, list_data_files, make_df, run


def test_hadoop_calls_do_not_scale_with_run_count(spark, tmp_path, monkeypatch):
    open_calls = []
    original_open = Storage._open
    num_runs = 250
    monkeypatch.setattr(
        Storage, "_open", lambda *args: open_calls.append(1) or original_open(*args)
    )
    runs_df = make_df(spark, [run(n, 10 * n, 1) for n in range(num_runs)], CRAWL_RUN)
    service = FakeService(tmp_path / "calls.log")
    job = ingest_ranges(runs_df, service, f"{tmp_path}/out", f"{tmp_path}/state")
    expected = [(n, 10 * n + offset) for n in range(num_runs) for offset in (0, 1)]
    assert sorted(job.profiles.select("run_id", "id").collect()) == expected
    assert len({file.parent for file in list_data_files(tmp_path / "out")}) == num_runs
    assert len(open_calls) < num_runs / 2


@pytest.mark.parametrize("mounted", [True, False])
def test_partitioned_write_preserves_all_rows(
    spark, awkward_dir, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Storage, "mounted", lambda *_: None)
    users_df = Tables(spark, awkward_dir).users
    keyed_df = users_df.withColumn("rest", pmod("id", lit(3)).cast("string"))
    counts_df = write_subfolders(
        keyed_df, tmp_path.as_uri(), "rest", col("run_id"), users_df.columns
    )
    assert to_multiset(counts_df) == to_multiset(keyed_df.groupBy("rest").count())
    assert to_multiset(
        spark.read.schema(keyed_df.schema).parquet(str(tmp_path))
    ) == to_multiset(keyed_df)


def test_many_folder_read_matches_glob_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollcall.sources.folders.FEW_FOLDERS", 0)
    legacy_table = pa.table(
        {"extra": ["x"], "id": pa.array([1], pa.int32()), "city": [{"title": "T"}]}
    )
    for folder in ("data_1_1_1", "data_2_2_2/deeper", "data_2_2_2/_hidden", "other"):
        (tmp_path / folder).mkdir(parents=True)
        pq.write_table(legacy_table, tmp_path / folder / "rows.parquet")
    (tmp_path / "data_3_3_3").mkdir()
    expected = to_multiset(read_folders(spark, [f"{tmp_path}/data_*"], STORED_PROFILE))
    assert expected.total() == 2
    assert to_multiset(read_run_folders(spark, str(tmp_path))) == expected
