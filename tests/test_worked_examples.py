"""Tests for planning and yield queries, on tables small enough to verify by hand."""

import pytest

from rollcall.catalog import discover_queries
from rollcall.functions.times import DAY_S
from rollcall.ingest.forecast import estimate_run_durations
from rollcall.schemas import CRAWL_RUN, ID_LINE
from rollcall.sources.tables import CRAWL_END
from tests.support import body, call, make_df, run, user, write_tables

# Three requests: the first succeeds on its third attempt with 20 of its 24 ids, the second returns
# a malformed body, and the third returns only an HTTP error.
CRAWL = {
    "crawl_runs": [run(1, 0, 49, backoff_s=5)],
    "responses": [
        call(1, status=503),
        call(2, status=None),
        call(3, body(range(20))),
        call(4, "{", request_no=1),
        call(5, "gone", request_no=2, status=410),
    ],
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        return sorted(
            discover_queries()[name](spark, write_tables(tmp_path, **tables)).collect()
        )

    return run_query


def test_run_yield(answer):
    assert answer("run_yield_summary", **CRAWL) == [
        (1, 3, 5, 5 + 10, 1, 1, 50, 4 + 24 + 2, 0.4)
    ]


def test_retry_limits(answer):
    result = answer("retry_limit_sweep", **CRAWL)
    assert result[:4] == [(0, 3, 1, 3), (1, 3, 1, 4), (2, 3, 2, 5), (3, 3, 2, 5)]


def test_failed_requests(answer):
    errors = [
        '{"error": {"error_code": 5}}',
        '{"error": {"error_code": "5"}}',
        '{"error": 5}',
    ]
    calls = [call(10 + n, text, request_no=3 + n) for n, text in enumerate(errors)]
    calls += [*CRAWL["responses"], call(20, request_no=6, status=None)]
    assert answer(
        "explain_failed_requests", crawl_runs=[run(1, 0, 170)], responses=calls
    ) == [
        (1, 2, "http_error", 5, "key-a", 410, None, "gone"),
        (1, 3, "service_error", 10, "key-a", 200, 5, errors[0]),
        (1, 4, "service_error", 11, "key-a", 200, None, errors[1]),
        (1, 6, "no_connection", 20, "key-a", None, None, None),
        (1, 7, "not_sent", None, None, None, None, None),
    ]


def test_stale_accounts(answer):
    cutoff_ms = (CRAWL_END - 30 * DAY_S) * 1000
    runs = [run(1, started_ms=cutoff_ms - 1), run(2, started_ms=cutoff_ms)]
    users = [
        user(1),
        user(2),
        user(2, 2),
        user(3, deactivated="banned"),
        user(4, 99),
        user(5, 2),
    ]
    assert answer("plan_stale_refresh", users=users, crawl_runs=runs) == [(0, 3, "1,4")]


def test_uncrawled_ranges(answer):
    runs = [run(1, 0, 30), run(2, 5, 2), run(3, 31, 4), run(4, 40, 0), run(5, 42, 9)]
    assert answer("uncrawled_id_ranges", crawl_runs=runs) == [(36, 39, 4), (41, 41, 1)]


def test_city_moves(answer):
    histories = {1: [7, 8, 7, 8], 2: [7, None, 8], 3: [9, 9]}
    users = [
        user(account, run_id, city={"id": city})
        for account, cities in histories.items()
        for run_id, city in enumerate(cities)
    ]
    assert answer("city_moves", users=users * 2) == [(7, 8, 3, 2), (8, 7, 1, 1)]


def test_estimate_run_durations(spark):
    """Check two batches of 15 requests and one of 2; with 2 workers, 5 slots take 3 rounds."""
    runs = make_df(
        spark, [run(1, 0, 32 * 24 - 1, slots=5, batch_size=15 * 24)], CRAWL_RUN
    )
    result = estimate_run_durations(
        runs, make_df(spark, [], ID_LINE), workers=2
    ).collect()
    assert result == [(1, 32, 3, 5, True, (3 + 3 + 1) / 3, (9 + 9 + 1) / 3)]
