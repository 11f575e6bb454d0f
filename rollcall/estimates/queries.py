"""Named queries for approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.estimates.distinct import (
    estimate_crawl_growth,
    daily_sketches,
    estimate_types_by_city,
)
from rollcall.estimates.distributions import (
    find_frequent_last_names,
    estimate_last_visit_quantiles,
)
from rollcall.estimates.samples import sample_by_type
from rollcall.estimates.screen import probe_id_bloom_filter, write_id_bloom_filter
from rollcall.sources.storage import new_work_folder, write_new
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.store.classify import classify


def approx_types_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account counts by city and account type across all cities."""
    return estimate_types_by_city(classify(Tables(spark, data_dir).users, CRAWL_END))


def approx_crawl_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate crawl growth."""
    tables = Tables(spark, data_dir)
    sketch_dir = new_work_folder(spark, "daily-sketches")
    return estimate_crawl_growth(
        write_new(daily_sketches(tables.users, tables.crawl_runs), sketch_dir)
    )


def approx_last_visit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate last-visit quantiles per platform to evaluate the inactivity threshold."""
    return estimate_last_visit_quantiles(Tables(spark, data_dir).users)


def approx_frequent_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent last names and their approximate counts using bounded memory."""
    return find_frequent_last_names(Tables(spark, data_dir).users)


def approx_stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored ids and check the id lists against it."""
    tables = Tables(spark, data_dir)
    bloom_filter = write_id_bloom_filter(
        tables.users, new_work_folder(spark, "id-summary")
    )
    return probe_id_bloom_filter(bloom_filter, tables.id_lines)


def sample_accounts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 accounts per type for manual review of the classification."""
    return sample_by_type(classify(Tables(spark, data_dir).users, CRAWL_END))
