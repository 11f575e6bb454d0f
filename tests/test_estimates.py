"""Check that estimates match exact results within their documented error bounds."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, struct, xxhash64

from rollcall.estimates import queries
from rollcall.estimates.distinct import estimate_types_by_city
from rollcall.estimates.distributions import PERCENTILES, find_frequent_last_names
from rollcall.estimates.samples import sample_by_type
from rollcall.estimates.screen import write_id_bloom_filter
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.sql import PARSED_LINES, TYPED_USERS
from rollcall.store.classify import classify
from tests.support import to_multiset, list_data_files, run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, awkward_dir):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return large_dir if request.param == "large" else awkward_dir


def get_exact_rows(data_dir, statement):
    return list(to_multiset(run_sql(data_dir, statement)).elements())


def assert_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - exact) <= max(3, 0.05 * exact)
        for key, exact in exact_counts.items()
    )


def test_types_by_city(spark, data_dir):
    statement = (
        f"SELECT city.id, type, count(DISTINCT id) FROM {TYPED_USERS} GROUP BY ALL"
    )
    rows = to_multiset(queries.approx_types_by_city(spark, data_dir))
    estimates = {(city, user_type): n for city, user_type, n in rows}
    assert_close(
        estimates,
        {
            (city, user_type): n
            for city, user_type, n in get_exact_rows(data_dir, statement)
        },
    )
    assert min(estimates.values()) >= 1


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    city = struct((col("id") % 3).cast("int").alias("id")).alias("city")
    users_df = spark.range(0, 200_000, numPartitions=1).select(
        "id", city, lit(0).alias("user_type")
    )
    shuffled_df = users_df.unionByName(users_df.where("id % 5 = 0")).repartition(7)
    assert to_multiset(estimate_types_by_city(shuffled_df)) == to_multiset(
        estimate_types_by_city(users_df)
    )


def test_crawl_growth(spark, data_dir):
    statement = (
        "SELECT started_ms // 86400000, id FROM users JOIN crawl_runs USING (run_id)"
    )
    ids_by_day = defaultdict(set)
    for day, account_id in get_exact_rows(data_dir, statement):
        ids_by_day[day].add(account_id)
    exact_counts, cumulative_ids = {}, set()
    for day in sorted(ids_by_day):
        cumulative_ids |= ids_by_day[day]
        exact_counts |= {
            (day, "day"): len(ids_by_day[day]),
            (day, "total"): len(cumulative_ids),
        }
    estimates = {}
    for day, daily_count, cumulative_count in to_multiset(
        queries.approx_crawl_growth(spark, data_dir)
    ):
        estimates |= {(day, "day"): daily_count, (day, "total"): cumulative_count}
    assert_close(estimates, exact_counts)


def test_last_visit_quantiles(spark, data_dir):
    statement = (
        "SELECT last_seen.platform, last_seen.time AS t FROM users WHERE t IS NOT NULL"
    )
    times = defaultdict(list)
    for platform, time in sorted(
        get_exact_rows(data_dir, statement), key=lambda visit: visit[1]
    ):
        times[platform].append(time)
    rows = to_multiset(queries.approx_last_visit_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(
        (p, q) for p in times for q in PERCENTILES
    )
    for platform, percentile, count, time in rows:
        lower_rank = bisect_left(times[platform], time)
        upper_rank = bisect_right(times[platform], time)
        assert count == len(times[platform])
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile + 1) / 100 * count + 1
        assert upper_rank >= (percentile - 1) / 100 * count - 1


def assert_frequent_items(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        name for name, n in exact_counts.items() if n > 0.002 * total
    } <= estimates.keys()
    assert all(exact_counts[name] >= 0.001 * total for name in estimates)
    assert all(
        abs(n - exact_counts[name]) <= 0.001 * total for name, n in estimates.items()
    )


def test_frequent_last_names(spark, data_dir):
    statement = "SELECT last_name FROM users WHERE deactivated IS NULL AND last_name IS NOT NULL"
    exact_counts = Counter(name for (name,) in get_exact_rows(data_dir, statement))
    assert_frequent_items(
        dict(queries.approx_frequent_last_names(spark, data_dir).collect()),
        exact_counts,
    )


def test_frequent_last_names_when_cardinality_exceeds_tracked_items(spark):
    name_expr = "string(CASE WHEN id % 1000 < 9 THEN -(id % 1000 div 3) - 1 ELSE id END) AS last_name"
    users_df = spark.range(400_000).selectExpr(name_expr, "string(NULL) AS deactivated")
    exact_counts = Counter(
        name for (name,) in to_multiset(users_df.select("last_name")).elements()
    )
    assert_frequent_items(
        dict(find_frequent_last_names(users_df).collect()), exact_counts
    )


def test_stored_id_bloom_filter(spark, data_dir):
    statement = f"""
        SELECT DISTINCT id, id IN (SELECT id FROM users) FROM {PARSED_LINES} WHERE id IS NOT NULL"""
    is_stored = dict(get_exact_rows(data_dir, statement))
    rows = queries.approx_stored_id_screen(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == sorted(is_stored)
    assert all(row.maybe_stored for row in rows if is_stored[row.id])
    false_positive_flags = [row.maybe_stored for row in rows if not is_stored[row.id]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_uses_under_three_bytes_per_id(spark, tmp_path):
    sparse_ids_df = spark.range(200_000).select(xxhash64("id").alias("id"))
    write_id_bloom_filter(
        sparse_ids_df.unionByName(sparse_ids_df), str(tmp_path / "summary")
    )
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 3 * 200_000


def test_stratified_sample(spark, data_dir):
    populations = defaultdict(list)
    for user_type, account_id in sorted(
        get_exact_rows(data_dir, f"SELECT DISTINCT type, id FROM {TYPED_USERS}")
    ):
        populations[user_type].append(account_id)
    rows = queries.sample_accounts_by_type(spark, data_dir).collect()
    for user_type, population in populations.items():
        sampled_ids = [
            row.id
            for row in rows
            if row.type == user_type and row.population == len(population)
        ]
        assert (
            len(sampled_ids)
            == len(set(sampled_ids) & set(population))
            == min(100, len(population))
        )
        if len(population) >= 1000:
            assert (
                25
                <= sum(
                    account_id < population[len(population) // 2]
                    for account_id in sampled_ids
                )
                <= 75
            )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, crawl_dir):
    classified_df = classify(Tables(spark, crawl_dir).users, CRAWL_END)
    shuffled_df = classified_df.unionByName(
        classified_df.where("id % 2 = 0")
    ).repartition(5)
    sample = to_multiset(sample_by_type(classified_df))
    assert to_multiset(sample_by_type(shuffled_df)) == sample
    assert to_multiset(sample_by_type(classified_df, seed=1)) != sample
