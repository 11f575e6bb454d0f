"""Tests for how the photo reports partition work across tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rollcall.reports import photos
from rollcall.schemas import STORED_PROFILE
from tests.support import column, make_df, user


def test_partition_count_scales_with_uploads(spark, monkeypatch):
    monkeypatch.setattr(photos, "UPLOADS_PER_TASK", 200)
    rows = [user(n, photos=[0, 3600, None, 7201]) for n in range(1000)]
    sessions_df = photos.sessionize_uploads(make_df(spark, rows, STORED_PROFILE))
    expected = [
        (n, *session)
        for n in range(1000)
        for session in [(1, 0, 3600, 2), (2, 7201, 7201, 1)]
    ]
    assert sorted(sessions_df.collect()) == expected
    totals_df = sessions_df.groupBy(spark_partition_id()).agg(
        F.sum("uploads").alias("uploads")
    )
    assert max(column(totals_df, "uploads")) < 300
