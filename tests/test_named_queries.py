"""Tests comparing each named query with its DuckDB reference SQL."""

import pytest

from rollcall.audits import sql as audits
from rollcall.catalog import discover_queries
from rollcall.gaps import sql as gaps
from rollcall.ingest import sql as ingest
from rollcall.plans import sql as plans
from rollcall.reports import sql as reports
from rollcall.store import sql as store
from rollcall.streaming import sql as streaming
from tests.support import assert_matches_sql, to_multiset, column, run_sql

QUERIES = discover_queries()

STATEMENTS = {
    "resolve_run_settings": plans.RESOLVED_RUN_SETTINGS,
    "plan_range_requests": plans.RANGE_REQUESTS,
    "plan_list_requests": plans.LIST_REQUESTS,
    "plan_stale_refresh": plans.STALE_REQUESTS,
    "explain_lost_ids": ingest.LOST_IDS,
    "explain_failed_requests": ingest.FAILED_REQUESTS,
    "forecast_crawl_time": ingest.CRAWL_FORECAST,
    "run_yield_summary": ingest.RUN_YIELDS,
    "retry_limit_sweep": ingest.RETRY_SWEEP,
    "validate_bodies": ingest.BODY_VERDICTS,
    "flatten_bodies": ingest.FLATTENED_PROFILES,
    "salvage_rejected_bodies": ingest.SALVAGED_PROFILES,
    "crawl_live_service": ingest.DRY_RUN_WORKLOAD,
    "classify_users": store.CLASSIFIED_USERS,
    "newest_row_per_id": store.LATEST_ROWS,
    "upsert_fresh_profiles": store.UPSERTED_PROFILES,
    "scrub_deleted_accounts": store.SCRUBBED_USERS,
    "backfill_daily_census": store.DAILY_CENSUS,
    "profile_history": store.PROFILE_VERSIONS,
    "type_transitions": store.TYPE_TRANSITIONS,
    "city_moves": store.CITY_TRANSITIONS,
    "range_coverage": gaps.RANGE_COVERAGE,
    "overlapping_runs": gaps.RANGE_OVERLAPS,
    "uncrawled_id_ranges": gaps.UNCRAWLED_RANGES,
    "report_types": reports.ACCOUNTS_BY_TYPE,
    "report_types_by_city": reports.TYPES_BY_CITY,
    "report_types_by_city_pivot": reports.TYPES_BY_CITY_MATRIX,
    "report_platforms": reports.ACCOUNTS_BY_PLATFORM,
    "report_top_cities": reports.TOP_CITIES,
    "report_open_closed": reports.OPEN_AND_CLOSED,
    "report_namesakes": reports.NAMESAKES,
    "report_top_last_names": reports.TOP_LAST_NAMES,
    "report_top_first_names": reports.TOP_FIRST_NAMES,
    "report_photos_by_year": reports.PHOTOS_BY_YEAR,
    "report_no_photos": reports.WITHOUT_PHOTOS,
    "report_recent_visits": reports.RECENT_VISITORS,
    "report_recent_by_type": reports.RECENT_VISITORS_BY_TYPE,
    "run_all_reports": reports.ALL_REPORTS,
    "accounts_by_city": reports.CITY_SHARES,
    "types_by_place_totals": reports.TYPES_BY_LOCATION,
    "top_names_per_city": reports.TOP_FIRST_NAMES_PER_CITY,
    "answer_name_searches": reports.SEARCH_MATCH_COUNTS,
    "namesake_groups": reports.NAMESAKE_GROUPS,
    "photo_burst_ratio": reports.BURST_EVIDENCE,
    "photos_by_calendar_month": reports.UPLOADS_BY_MONTH,
    "photo_upload_sessions": reports.UPLOAD_SESSIONS,
    "platform_share_by_last_visit": reports.PLATFORM_SHARES,
    "photo_cohort_retention": reports.COHORT_RETENTION,
    "types_by_id_block": reports.TYPES_BY_BLOCK,
    "idle_threshold_sweep": reports.IDLE_SWEEP,
    "bot_threshold_sweep": reports.BOT_SWEEP,
    "banned_id_waves": reports.BAN_WAVES,
    "bot_farm_groups": reports.BOT_FARMS,
    "rate_limit_breaches": audits.RATE_BREACHES,
    "service_error_summary": audits.ERROR_SUMMARY,
    "harvest_city_titles": audits.CITY_TITLES,
    "unknown_body_fields": audits.UNKNOWN_FIELDS,
    "repeated_id_audit": audits.REPEATED_IDS,
    "validate_stored_users": audits.STORED_FAULTS,
    "run_field_coverage": audits.FIELD_COVERAGE,
    "stream_ingest_responses": streaming.LANDED_PROFILES,
    "stream_classify_users": streaming.TYPE_COUNTS,
    "stream_current_profiles": streaming.CURRENT_PROFILES,
    "stream_fetch_health": streaming.FETCH_HEALTH,
    "stream_run_progress": streaming.RUN_PROGRESS,
    "stream_failure_spells": streaming.FAILURE_SESSIONS,
}

# These queries switch to a code path with slicing and shuffle joins for large groups or tables.
SIZE_DEPENDENT = (
    "plan_list_requests",
    "profile_history",
    "type_transitions",
    "city_moves",
    "plan_stale_refresh",
    "backfill_daily_census",
    "range_coverage",
    "overlapping_runs",
    "banned_id_waves",
    "answer_name_searches",
    "upsert_fresh_profiles",
    "scrub_deleted_accounts",
    "validate_stored_users",
    "stream_run_progress",
)


@pytest.mark.parametrize("tables", ["crawl_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_sql_when_sliced(spark, awkward_dir, sliced, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert run_sql(awkward_dir, STATEMENTS[name]).num_rows > 0


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert not to_multiset(QUERIES[name](spark, empty_dir))


@pytest.mark.parametrize(
    "name, ordered_by",
    [
        ("report_platforms", "amount"),
        ("report_top_cities", "number_of_users"),
        ("report_top_last_names", "last_name"),
        ("report_top_first_names", "first_name"),
        ("report_photos_by_year", "year"),
    ],
)
def test_ranked_reports_are_sorted(spark, crawl_dir, name, ordered_by):
    rows = QUERIES[name](spark, crawl_dir).collect()
    expected = run_sql(crawl_dir, STATEMENTS[name])[ordered_by].to_pylist()
    assert [row[ordered_by] for row in rows] == expected


def test_preview_returns_ten_classified_rows(spark, awkward_dir):
    preview = to_multiset(QUERIES["preview_classified"](spark, awkward_dir))
    assert preview.total() == 10
    assert preview <= to_multiset(run_sql(awkward_dir, store.CLASSIFIED_USERS))


def test_run_all_reports_registers_sql_views(spark, awkward_dir):
    QUERIES["run_all_reports"](spark, awkward_dir)
    assert_matches_sql(
        spark.sql("FROM users_extended"), awkward_dir, store.CLASSIFIED_USERS
    )
    assert sorted(column(spark.sql("FROM users"), "id")) == sorted(
        column(spark.sql("FROM users_extended"), "id")
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
