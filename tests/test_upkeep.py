"""Tests for maintenance jobs and report options, on tables small enough to verify by hand."""

from rollcall.audits.stored import compute_field_coverage
from rollcall.reports.standard import top_cities
from rollcall.reports.views import large_cities
from rollcall.schemas import STORED_PROFILE
from rollcall.store.scrub import find_deleted_ids, scrub_personal_data
from tests.support import make_df, seen, user


def test_scrubs_only_currently_deleted_accounts(spark):
    rows = [
        user(1, 1, last_name="Gone"),
        user(1, 2, deactivated="deleted"),
        user(2, 1, deactivated="deleted"),
        user(2, 2, last_name="Back"),
        user(3, 1, last_name="Banned", deactivated="banned"),
    ]
    users = make_df(spark, rows, STORED_PROFILE)
    scrubbed = (
        scrub_personal_data(users, find_deleted_ids(users))
        .orderBy("id", "run_id")
        .collect()
    )
    assert [row.last_name for row in scrubbed] == [None, None, None, "Back", "Banned"]
    assert [row.deactivated for row in scrubbed] == [
        row.get("deactivated") for row in rows
    ]


def test_field_coverage_flags_only_run_with_coverage_drop(spark):
    rows = [
        user(
            account, run_id, last_seen=seen(1) if run_id != 3 and account % 10 else None
        )
        for run_id in range(5)
        for account in range(50)
    ]
    flagged = compute_field_coverage(make_df(spark, rows, STORED_PROFILE)).where(
        "suspect"
    )
    assert flagged.select("run_id", "field").collect() == [(3, "last_seen")]


def test_unnamed_cities_count_toward_top_n_unless_excluded(spark):
    city_ids = [None] * 4 + [7] * 3 + [60] * 2 + [282]
    users = make_df(
        spark, [user(n, city={"id": c}) for n, c in enumerate(city_ids)], STORED_PROFILE
    )
    cities = large_cities(spark)
    assert top_cities(users, cities, 3).collect() == [("Kazan", 2)]
    named_cities = top_cities(users, cities, 3, rank_unnamed=False)
    assert named_cities.collect() == [("Kazan", 2), ("Minsk", 1)]
