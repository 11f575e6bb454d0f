"""Test the full crawl cycle, from pending runs to counts by account type."""

from rollcall.ingest import cycle
from rollcall.schemas import CRAWL_RUN, ID_LINE, STORED_PROFILE
from tests.support import make_df, run, user


def test_crawl_output_is_scanned_once(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    crawled_df = make_df(spark, [user(2), user(3)], STORED_PROFILE).mapInArrow(
        count_rows, STORED_PROFILE
    )
    monkeypatch.setattr(cycle, "crawl", lambda *_: crawled_df)
    users_df = make_df(spark, [user(1)], STORED_PROFILE)
    runs_df = make_df(spark, [run(1, 1, 3, state="stored")], CRAWL_RUN)
    report_df = cycle.crawl_and_compare(
        users_df, runs_df, make_df(spark, [], ID_LINE), None, str(tmp_path), 0
    )
    assert report_df.collect() == [("active", 1, 3)]
    assert spark.read.text(f"{tmp_path}/missing").collect() == [("4",)]
    assert rows_read.value == 2
