"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from rollcall.catalog import discover_queries
from rollcall.operators.ordering import SLICE_COLUMN
from rollcall.schemas import STORED_PROFILE
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.store.classify import classify, write_classified
from rollcall.store.history import build_profile_versions
from tests.support import list_data_files, make_df, physical_plan, user

QUERIES = discover_queries()
REPORTS = [name for name in QUERIES if name.startswith("report_")]


def get_broadcast_subplan_lines(plan):
    """Yield the plan lines nested under each BroadcastExchange node."""
    lines = plan.splitlines()
    for index, line in enumerate(lines):
        if (depth := line.find("BroadcastExchange")) < 0:
            continue
        for next_line in lines[index + 1 :]:
            if re.search(r"\w", next_line).start() <= depth:
                break
            yield next_line


@pytest.fixture
def plan_of(spark, crawl_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    settings({"spark.sql.debug.maxToStringFields": "500"})
    return lambda name: physical_plan(QUERIES[name](spark, crawl_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_codegen_friendly_operators(plan_of, name):
    assert not re.search(
        "Python|Arrow|lambda|Cartesian|NestedLoop|SortAggregate", plan_of(name)
    )


def test_classify_does_not_shuffle(spark, crawl_dir):
    assert "Exchange" not in physical_plan(
        classify(Tables(spark, crawl_dir).users, CRAWL_END)
    )


def test_write_classified_limits_files_without_reducing_parallelism(
    spark, crawl_dir, tmp_path
):
    partitioned_df = Tables(spark, crawl_dir).users.repartition(40)
    tagged_df = partitioned_df.withColumn("id", spark_partition_id().cast("long"))
    written_df = write_classified(
        tagged_df, f"{tmp_path}/typed", CRAWL_END, max_files=4
    )
    assert len(list_data_files(tmp_path)) == 4
    # Each file has rows from every input partition only if the shuffle ran after classification.
    assert written_df.select("id", input_file_name()).distinct().count() == 4 * 40


def test_only_long_histories_are_sliced(spark, monkeypatch):
    monkeypatch.setattr("rollcall.operators.ordering.GROUP_LIMIT", 50)
    short_histories = [user(n // 2, n, last_name=str(n)) for n in range(400)]
    plan = physical_plan(
        build_profile_versions(make_df(spark, short_histories, STORED_PROFILE))
    )
    assert SLICE_COLUMN not in plan and "Join" not in plan

    long_history = [user(-1, n, last_name=str(n // 3)) for n in range(300)]
    versions_df = build_profile_versions(
        make_df(spark, short_histories + long_history, STORED_PROFILE)
    )
    slice_files = [path for path in versions_df.inputFiles() if "/slices-" in path]
    assert spark.read.parquet(*slice_files).count() == len(long_history)
    actual = versions_df.where("id = -1").select("version_no", "from_run_id").collect()
    assert sorted(actual) == [(n + 1, 3 * n) for n in range(100)]
    assert versions_df.count() == len(short_histories) + 100


@pytest.mark.parametrize(
    "name",
    [
        "explain_lost_ids",
        "explain_failed_requests",
        "run_yield_summary",
        "retry_limit_sweep",
    ],
)
def test_loss_reports_avoid_python_udfs(plan_of, name):
    assert not re.search("Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name, expected",
    [
        ("report_recent_visits", "GreaterThanOrEqual(last_seen.time,1617840000)"),
        (
            "report_recent_visits",
            "ReadSchema: struct<id:bigint,last_seen:struct<time:bigint>>",
        ),
        ("report_namesakes", "EqualTo(first_name,Velmira)"),
        ("report_types_by_city", "In(city.id"),
        ("report_top_cities", "ReadSchema: struct<id:bigint,city:struct<id:int>>"),
        ("report_top_last_names", "TakeOrderedAndProject(limit=10"),
        (
            "report_platforms",
            "ReadSchema: struct<id:bigint,last_seen:struct<platform:int>>",
        ),
        ("flatten_bodies", "EqualTo(status,200)"),
    ],
)
def test_plans_use_pushdown_and_column_pruning(plan_of, name, expected):
    assert expected in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "top_names_per_city",
        "sample_accounts_by_type",
        "types_by_id_block",
        "platform_share_by_last_visit",
        "photo_cohort_retention",
        "profile_history",
        "type_transitions",
    ],
)
def test_window_group_limit_is_applied_before_the_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["flatten_bodies", "harvest_city_titles", "service_error_summary"]
)
def test_response_bodies_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_names_are_normalized_once_without_python_udfs(plan_of):
    plan = plan_of("namesake_groups")
    assert "Python" not in plan
    assert plan.count("reflect(") == 2


def test_response_bodies_are_never_broadcast(plan_of):
    assert "body:string" in plan_of("explain_lost_ids")
    assert not any(
        "body:string" in line
        for line in get_broadcast_subplan_lines(plan_of("explain_lost_ids"))
    )


@pytest.mark.parametrize(
    "name", ["plan_list_requests", "overlapping_runs", "banned_id_waves"]
)
def test_exploded_ranges_are_never_broadcast(plan_of, name):
    assert not any(
        "RoundRobinPartitioning" in line
        for line in get_broadcast_subplan_lines(plan_of(name))
    )
