"""Test skewed joins where one hot key has a third of the rows and neither side is broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from rollcall.audits.calls import find_rate_limit_violations
from rollcall.gaps import coverage
from rollcall.operators.id_sets import pack_ids
from rollcall.schemas import CRAWL_RUN, RESPONSE, STORED_PROFILE
from rollcall.store.scrub import scrub_personal_data
from tests.support import call, column, make_df, make_ids_df, run, user

ROWS = 9000


@pytest.fixture(autouse=True)
def many_small_partitions(settings, sliced):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


def hot(index):
    return index * (index % 3 > 0)


def assert_no_skew(df):
    partition_sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_rate_limit_audit_avoids_skew_on_hot_timestamp(spark):
    calls_df = make_df(
        spark, [call(n, at_us=hot(n) * 10**7) for n in range(ROWS)], RESPONSE
    )
    violations_df = find_rate_limit_violations(calls_df)
    assert column(violations_df, "calls_in_second") == [ROWS // 3] * (ROWS // 3)
    assert_no_skew(violations_df)


def test_scrub_avoids_skew_on_hot_account_id(spark):
    rows = [user(64 * hot(n), n, last_name=f"{n}" * 9) for n in range(ROWS)]
    scrubbed_df = scrub_personal_data(
        make_df(spark, rows, STORED_PROFILE), pack_ids(make_ids_df(spark, [0]))
    )
    scrubbed_pdf = scrubbed_df.withColumn("task", spark_partition_id()).toPandas()
    assert scrubbed_pdf.last_name.isna().sum() == ROWS // 3
    assert scrubbed_pdf.task.value_counts().max() < ROWS / 6


def test_coverage_avoids_skew_on_hot_range_bound(spark, monkeypatch):
    joined_dfs = []
    original_lookup = coverage.salted_lookup

    def spy_lookup(*args, **kwargs):
        joined_dfs.append(original_lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(coverage, "salted_lookup", spy_lookup)
    runs_df = make_df(spark, [run(n, 64 * hot(n), 9) for n in range(ROWS)], CRAWL_RUN)
    coverage_df = coverage.coverage(runs_df, make_df(spark, [user(5)], STORED_PROFILE))
    assert sum(column(coverage_df, "present")) == ROWS // 3
    assert_no_skew(*joined_dfs)
